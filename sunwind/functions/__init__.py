"""Column expressions: conversion, calendar, scores, statistics and names."""

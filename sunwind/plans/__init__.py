"""Whole jobs and the lake-level queries built from the operators."""

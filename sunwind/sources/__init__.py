"""Readers: lake tables, landed JSON Lines, Parquet, CSV trees, listings and topics."""

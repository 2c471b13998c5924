"""Writers: Parquet tables, site-partitioned tables, single-file CSV exports, history and topics."""

"""I/O for CSV, Parquet, tables with keyed upserts, and shared scratch storage."""

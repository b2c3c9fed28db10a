"""I/O for Parquet tables, CSV files, the catalog, scratch storage and published snapshots."""

"""Ingestion of delivered CSV files that have not been staged yet. The inbox table holds one whole file per row."""

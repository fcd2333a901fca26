"""Readers and writers: input tables, staged snapshot text, curated Parquet, CSV export."""

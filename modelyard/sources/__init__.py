"""Readers and writers: Parquet tables, raw files, exports and versioned tables."""

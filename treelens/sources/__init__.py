"""Readers and writers for Parquet tables, review file directories, saved results and versioned tables."""

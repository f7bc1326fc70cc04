"""Readers and writers: parquet tables, raw upload lines, CSV sinks."""

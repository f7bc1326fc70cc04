"""Structured Streaming jobs: incremental upload ingest and usage meter."""

"""Structured Streaming jobs: incremental ingest and stateful aggregates."""

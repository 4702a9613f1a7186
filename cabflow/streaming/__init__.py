"""Structured Streaming jobs: file ingestion, streaming staging and marts."""

"""Structured Streaming jobs: folder ingestion, change-feed merging, daily counts."""

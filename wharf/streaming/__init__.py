"""Streaming jobs: deduplicated log ingestion and a rolling retention table."""

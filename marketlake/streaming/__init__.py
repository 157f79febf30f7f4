"""Streaming ingest jobs."""

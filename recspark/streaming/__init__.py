"""Structured Streaming versions of the rating statistics and the rating ingest."""

"""Structured Streaming versions of the load, encode and score jobs."""

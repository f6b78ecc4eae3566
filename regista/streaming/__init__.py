"""Structured Streaming ingestion of landed snapshot files."""

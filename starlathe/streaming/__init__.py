"""Incremental ingestion of newly arrived files with Structured Streaming."""

"""Incremental ingestion of landed feed payload files with Structured Streaming."""

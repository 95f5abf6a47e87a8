"""Structured Streaming ingestion of landing extracts."""

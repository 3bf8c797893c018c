"""Structured Streaming ingestion of the three feeds into bronze, silver and gold."""

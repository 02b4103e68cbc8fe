"""Structured Streaming ingest of the landed export."""

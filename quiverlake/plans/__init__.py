"""Ingest jobs and cohort analytics."""

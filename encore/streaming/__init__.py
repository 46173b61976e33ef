"""Structured Streaming jobs: upsert ingestion and running aggregates that survive restarts."""

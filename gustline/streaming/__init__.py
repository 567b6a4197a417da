"""Structured Streaming jobs: continuous bronze ingestion and hourly wind aggregates."""

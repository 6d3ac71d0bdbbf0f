"""Structured Streaming jobs: live ingest, streaming indicators and alerts."""

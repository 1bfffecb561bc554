"""Structured Streaming jobs: continuous customer measures, assignments and ingest."""

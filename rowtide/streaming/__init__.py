"""Structured Streaming jobs: continuous ingest, dead-letter archive and live tables."""

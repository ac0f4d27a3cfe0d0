"""Structured Streaming jobs: landing directory ingestion and incrementally updated tables."""

"""A pitch-by-pitch baseball warehouse on Spark: ingestion, loads, audits, features and models."""

__version__ = "0.1.0"

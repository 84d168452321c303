"""Governed clinical data jobs on Spark: ingestion, quality, features, models, search, events."""

__version__ = "0.1.0"

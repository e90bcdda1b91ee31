"""Ingestion of the source feeds and manually maintained sheets into cleaned tables."""

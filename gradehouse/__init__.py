"""Spark jobs that load academic transcripts into a star schema and build reports on it."""

__version__ = "0.1.0"

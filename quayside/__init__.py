"""Quayside: Spark jobs that ingest a retailer's files and messages into warehouse tables."""

__version__ = "0.1.0"

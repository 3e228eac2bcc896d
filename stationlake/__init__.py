"""Spark jobs that ingest weather API responses into a data lake of station readings."""

__version__ = "0.1.0"

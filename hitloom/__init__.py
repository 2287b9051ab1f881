"""Generate, publish, ingest and analyse web requests with Spark."""

__version__ = "0.1.0"

"""Change data capture on Spark: ingest change events, model them, and validate the result."""

__version__ = "0.2.0"

"""Electricity-meter telemetry on Apache Spark: ingest, storage, rollups and analytics."""

__version__ = "0.1.0"

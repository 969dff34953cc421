"""Tramlake: ingest, store and analyse public-transit positions and schedules on Spark."""

__version__ = "0.1.0"

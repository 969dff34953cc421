"""Queries for the ingestion pipeline, from feed polls to stored and exported positions."""

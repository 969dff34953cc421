"""Queries for feed completeness and data quality."""

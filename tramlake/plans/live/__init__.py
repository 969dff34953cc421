"""Queries for the live map and its lookups."""

"""Queries that load, validate and analyze the static schedule."""

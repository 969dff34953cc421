"""Queries that replay stored data through the streaming jobs."""

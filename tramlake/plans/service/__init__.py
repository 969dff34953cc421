"""Queries on observed transit service."""

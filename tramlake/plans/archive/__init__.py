"""Queries for retention, the cold archive and legacy exports."""

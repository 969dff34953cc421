"""Readers and writers: feed payloads, schedule files, archive objects and stored tables."""

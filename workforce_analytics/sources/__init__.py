"""Readers, typed ingest and request parsing."""

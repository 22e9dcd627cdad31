"""Readers and writers for the raw, landed, curated and published zones."""

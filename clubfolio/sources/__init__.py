"""Readers and writers: declared-schema tables, CSV exports and hand-offs, published tables."""

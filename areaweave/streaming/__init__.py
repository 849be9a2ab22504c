"""Incremental and streaming versions of the ingest and count jobs."""

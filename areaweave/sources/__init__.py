"""Readers for the raw tables, register archive decoding and stage tables."""

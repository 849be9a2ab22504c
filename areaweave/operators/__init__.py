"""Reusable table operators: spatial join, overlay, validity, statistics."""

"""Dimension table maintenance and lookups."""

"""Validation, deduplication, routing and mirroring of raw messages."""

"""Streaming job types and the state they maintain across micro-batches."""

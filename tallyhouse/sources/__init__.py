"""Readers and decoders for the warehouse's inputs: message topics, routing rules and stored tables."""

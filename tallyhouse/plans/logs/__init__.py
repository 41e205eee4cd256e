"""Transform raw app logs into traffic fact tables."""

"""Search query analytics."""

"""Aggregations and reports on page views and visitors."""

"""Daily dashboard metrics, computed from the summary tables."""

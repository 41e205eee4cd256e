"""Machine learning models trained on orders and product views."""

from datetime import UTC, datetime

# Default train/test cutoff: models train on earlier data, and the rest is held out for evaluation.
DEFAULT_HOLDOUT_START = datetime(2024, 3, 4, tzinfo=UTC)

"""Retry logic for writes."""

import logging
import time
from collections.abc import Callable

MAX_WRITE_RETRIES = 3

_INITIAL_BACKOFF_SECONDS = 0.2
_log = logging.getLogger(__name__)


def with_retries(
    write: Callable[[], None], max_retries: int = MAX_WRITE_RETRIES
) -> None:
    """Run an idempotent write, retrying up to ``max_retries`` times with exponential backoff."""
    for attempt in range(max_retries):
        try:
            return write()
        except Exception as error:
            _log.warning(
                "write failed, retry %d of %d: %s", attempt + 1, max_retries, error
            )
            time.sleep(_INITIAL_BACKOFF_SECONDS * 2**attempt)
    return write()

"""Deduplicate rows to one version per key.

These functions use aggregations rather than windows: partial aggregation runs before the shuffle, so a key with
many versions sends only one row per task to its reducer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    )
    return deduplicated_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_chosen.`{name}`" for name in rows.columns)
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Null is a valid key and sorts first."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)

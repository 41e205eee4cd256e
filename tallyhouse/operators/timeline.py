"""Skew-tolerant running aggregates over each key's preceding or following rows.

A plain window sorts all rows of a key in a single task. This module samples the data to detect hot keys and
splits each into consecutive slices. Windows run per slice, and one summary row per slice carries the aggregates
across slice boundaries. Sampling only determines the boundaries; results are exact wherever they fall.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.values import ColumnOrName, to_column, zero_if_null

MIN_SLICE_ROWS = 2_000
MAX_SLICES = 20_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_MIN_BIGINT = -(2**63)
_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed slice by slice."""

    value: Column
    running: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def nearest_non_null(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that returns the nearest non-null value."""
    return RunningAggregate(
        to_column(value),
        running=lambda values: F.last(values, ignorenulls=True),
        of_slice=lambda values, position: F.max_by(
            values, F.when(values.isNotNull(), position)
        ),
        combine=F.coalesce,
    )


def greatest(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(
        to_column(value), F.max, lambda values, _: F.max(values), F.greatest
    )


def total(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum that is zero when there are no values."""
    return RunningAggregate(
        to_column(value),
        F.sum,
        lambda values, _: F.sum(values),
        lambda slice_sum, carried_sum: zero_if_null(slice_sum)
        + zero_if_null(carried_sum),
    )


def _ordinals(order: Sequence[str]) -> list[Column]:
    return [
        F.coalesce(F.col(name).cast("bigint"), F.lit(_MIN_BIGINT)) for name in order
    ]


def _sample_slice_boundaries(
    df: DataFrame, position: Column, rows_per_slice: int | None
) -> list[list[int]]:
    """Return the sorted positions at which to split hot keys. The sample size is bounded regardless of input size."""
    row_count = df.count()
    if rows_per_slice is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_slice = max(
            MIN_SLICE_ROWS, row_count // (num_partitions * _SLICES_PER_PARTITION)
        )
    rows_per_slice = max(rows_per_slice, row_count // MAX_SLICES)
    if row_count <= rows_per_slice:
        return []
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = sorted(
        row[0]
        for row in df.select(position)
        .sample(fraction=step / rows_per_slice, seed=0)
        .collect()
    )
    return [
        boundary
        for _, key_samples in groupby(sample, key=lambda point: point[0])
        for boundary in list(key_samples)[step::step]
    ]


def _find_slice_index(position: Column, boundaries: list[list[int]]) -> Column:
    """Count the sorted boundaries at or before ``position`` using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= position, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)


def _preceding_window(
    partition_cols: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Chained ``look_back`` and ``look_ahead`` calls share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int | None = None,
    ) -> "Timeline":
        """Build a timeline sorted by the integer columns ``order``, which must have no ties within a key.

        ``df`` is counted and sampled eagerly, so it should be cached or materialized. If ``keys`` is empty, all
        rows form one timeline.
        """
        key_hash = F.xxhash64(F.lit(0), *keys)
        position = F.array(key_hash, *_ordinals(order))
        boundaries = _sample_slice_boundaries(df, position, rows_per_slice)
        is_hot_key = key_hash.isin(sorted({boundary[0] for boundary in boundaries}))
        slice_index = (
            F.when(is_hot_key, _find_slice_index(position, boundaries))
            if boundaries
            else F.lit(None).cast("int")
        )
        return cls(df.withColumn(_SLICE, slice_index), keys, order, bool(boundaries))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> "Timeline":
        return replace(self, _rows=self._rows.where(condition))

    def look_back(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per aggregate, computed over the preceding rows of the same key."""
        return self._look(aggregates, lambda ordinal: ordinal)

    def look_ahead(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per aggregate, computed over the following rows of the same key."""
        return self._look(aggregates, F.bitwise_not)

    def _look(
        self,
        aggregates: dict[str, RunningAggregate],
        sort_key: Callable[[Column], Column],
    ) -> "Timeline":
        order = [sort_key(ordinal) for ordinal in _ordinals(self._order)]
        slice_window = _preceding_window([*self._keys, _SLICE], order)
        df = self._rows.withColumns(
            {
                name: agg.running(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        carried_values = dict.fromkeys(aggregates, F.lit(None))
        if self._has_cuts:
            # One row per slice of a hot key, so the size of the broadcast is bounded by MAX_SLICES.
            summaries = F.broadcast(
                self._carried_into_slices(aggregates, order, sort_key(F.col(_SLICE)))
            )
            df = df.join(
                summaries, F.struct(*self._keys, _SLICE) == F.col("_into"), "left"
            )
            carried_values = {name: F.col("_carried")[name] for name in aggregates}
        df = df.withColumns(
            {
                name: agg.combine(F.col(name), carried_values[name])
                for name, agg in aggregates.items()
            }
        )
        return replace(self, _rows=df.drop("_into", "_carried"))

    def _carried_into_slices(
        self,
        aggregates: dict[str, RunningAggregate],
        order: list[Column],
        slice_order: Column,
    ) -> DataFrame:
        slice_summaries = (
            self._rows.where(F.col(_SLICE).isNotNull())
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    agg.of_slice(agg.value, F.struct(*order)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        prior_slices_window = _preceding_window(self._keys, [slice_order])
        carried_values = F.struct(
            *(
                agg.running(F.col(name)).over(prior_slices_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return slice_summaries.select(
            F.struct(*self._keys, _SLICE).alias("_into"),
            carried_values.alias("_carried"),
        )

"""Base class and helpers for jobs that join multiple streams."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_to_timestamp
from tallyhouse.functions.values import pushdown_barrier
from tallyhouse.operators.joins import having_keys, join_in_range, union_all
from tallyhouse.operators.versions import latest
from tallyhouse.session import cached
from tallyhouse.sinks.tables import Table
from tallyhouse.streaming.event_time import post_watermark_filter
from tallyhouse.streaming.job import Job

JoinSides = dict[str, DataFrame]
# Takes a single-column DataFrame of join keys and returns each side's matching rows from previous batches.
SideLookup = Callable[[DataFrame], JoinSides]


class JoinSide(NamedTuple):
    """One join input, defined by a filter condition and a projection over a stream."""

    condition: Column
    row: Column


def side(condition: Column, *columns: Column | str) -> JoinSide:
    """Define a join side that selects ``msg_id``, ``ts`` and ``columns`` from rows matching ``condition``."""
    return JoinSide(condition, F.struct("msg_id", "ts", *columns))


def with_join_sides(df: DataFrame, **sides: JoinSide) -> DataFrame:
    """Extract multiple join sides from one stream in a single pass, as one named struct column per side."""
    filtered_df = df.where(
        reduce(or_, (join_side.condition for join_side in sides.values()))
    )
    return filtered_df.select(
        *(F.when(*join_side).alias(name) for name, join_side in sides.items())
    )


def filter_by_keys(df: DataFrame, key_field: str, keys_df: DataFrame) -> DataFrame:
    """Filter a join side to rows whose ``key_field`` appears in the single-column ``keys_df``."""
    return having_keys(
        df.withColumn("_key", F.col(key_field)), keys_df.toDF("_key").dropna()
    ).drop("_key")


def thinned(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    dedup_fn: Callable = latest,
) -> DataFrame:
    """Deduplicate a join side by key to prevent fan-out in the join.

    Streaming DataFrames are returned unchanged because the final version of a row is not yet known. Their
    duplicates are resolved by the output table's merge instead.
    """
    if df.isStreaming:
        return df
    return dedup_fn(df.withColumn("_key", F.struct(*key_cols)), ["_key"], order).drop(
        "_key"
    )


def _event_second(sides_df: DataFrame) -> Column:
    return F.coalesce(*(f"{name}.ts" for name in sides_df.columns))


class JoinJob(Job):
    """A job that defines a join once and picks the execution strategy based on the run mode.

    A time-bounded join in live mode runs as a stream-stream join, where the watermark evicts rows too old to
    match. In backlog mode, or without a time bound, matching rows can be of any age. The inputs are then persisted
    in a state table indexed by join key, and each batch reads only the previous rows that share its keys.

    Each side is a DataFrame with a struct column named after the side and a ``<name>_time`` timestamp.

    Attributes:
        within_seconds: The maximum ``ts`` difference between matching rows, or None for an unbounded join.
    """

    within_seconds: int | None = None

    @abstractmethod
    def inputs_by_stream(self) -> list[DataFrame]:
        """Return one DataFrame per input stream, with one struct column per side; see :func:`with_join_sides`."""

    @abstractmethod
    def pair(self, **sides: DataFrame) -> DataFrame:
        """Join the sides, which may be streaming or batch DataFrames, preserving their struct columns."""

    @abstractmethod
    def finish(self, joined_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform newly joined rows into rows of the main output table."""

    def filed_under(self, side_name: str) -> tuple[str, ...]:
        """Return the fields used as lookup keys for a side's rows in the state table."""
        return ("order_id",)

    def related(self, lookup_fn: SideLookup, new_sides: JoinSides) -> JoinSides:
        """Fetch the previous rows needed to join the new ones, by default those with the same ``order_id``."""
        return lookup_fn(
            union_all(df.select(f"{name}.order_id") for name, df in new_sides.items())
        )

    def changed_pairs(
        self, previous_sides: JoinSides, new_sides: JoinSides
    ) -> DataFrame:
        """Return the incremental join result, by default the joined rows in which at least one side is new."""
        joined_df = self.pair(
            **{
                name: new_sides[name].unionByName(previous_sides[name])
                for name in new_sides
            }
        )
        return joined_df.where(" or ".join(f"`{name}`.is_fresh" for name in new_sides))

    def join_close(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: tuple[str, str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on two ``side.field`` keys within the job's time bounds."""
        time_cols = tuple(f"{key.partition('.')[0]}_time" for key in keys)
        on = F.col(keys[0]) == F.col(keys[1])
        return join_in_range(
            left,
            right,
            on,
            time_cols,
            self.time_limits(),
            how,
            self.settings.join_salts,
        )

    def time_limits(self) -> tuple[int, int]:
        """Return the minimum and maximum offset of a matching row's ``ts``, in seconds."""
        return -self.within_seconds, self.within_seconds

    def lateness_seconds(self) -> int:
        """Return the watermark delay. It covers the join's time bound, since state is retained that long anyway."""
        return max(self.within_seconds, self.settings.disorder_seconds)

    def holds_rows(self) -> bool:
        return self.settings.live and self.within_seconds is not None

    def lasting_settings(self) -> dict:
        state_layout = (
            {"join_salts": self.settings.join_salts}
            if self.holds_rows()
            else {"kept_rows": "by join key"}
        )
        return super().lasting_settings() | state_layout

    def source(self) -> DataFrame:
        if not self.holds_rows():
            return union_all(self.inputs_by_stream())
        sides = {}
        for stream_df in self.inputs_by_stream():
            # Sides from the same stream share a watermark, so a rarely updated table cannot stall it.
            # This also requires that filters inferred from the join are not pushed down below the watermark.
            watermarked_df = self.watermarked(
                stream_df, _event_second(stream_df), " and ".join(stream_df.columns)
            )
            for name in stream_df.columns:
                df = watermarked_df.where(
                    post_watermark_filter(F.col(name).isNotNull())
                )
                sides[name] = df.select(
                    pushdown_barrier(name).alias(name),
                    F.col("event_time").alias(f"{name}_time"),
                )
        return self.pair(**sides)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cache_stack:
            joined_df = (
                batch_df
                if self.holds_rows()
                else self._pair_with_kept_rows(batch_df, batch_id, cache_stack)
            )
            self.publish_merged(self.finish(joined_df, batch_id), batch_id)

    def _pair_with_kept_rows(
        self, df: DataFrame, batch_id: int, cache_stack: ExitStack
    ) -> DataFrame:
        def split_sides(sides_df: DataFrame, is_new: bool) -> JoinSides:
            return {
                name: sides_df.where(F.col(name).isNotNull()).select(
                    F.col(name).withField("is_fresh", F.lit(is_new)).alias(name),
                    seconds_to_timestamp(f"{name}.ts").alias(f"{name}_time"),
                )
                for name in df.columns
            }

        def read_previous_sides(keys_df: DataFrame) -> JoinSides:
            matched_df = state.read(
                before=batch_id, keys=keys_df.toDF("join_key").dropna()
            )
            return split_sides(cache_stack.enter_context(cached(matched_df)), False)

        def get_join_keys(name: str) -> Column:
            return F.when(
                F.col(name).isNotNull(),
                F.array(*(F.col(name)[key] for key in self.filed_under(name))),
            )

        keyed_df = df.select(
            F.posexplode(F.coalesce(*map(get_join_keys, df.columns))).alias(
                "copy", "join_key"
            ),
            "*",
        )
        state = self.state(
            Table(
                "join_inputs", keyed_df.schema.toNullable().toDDL(), key=("join_key",)
            )
        )
        state.write(keyed_df, batch_id)
        new_sides = split_sides(state.batch(batch_id).where("copy = 0"), True)
        if not state.has_batches(before=batch_id):
            return self.pair(**new_sides)
        return self.changed_pairs(
            self.related(read_previous_sides, new_sides), new_sides
        )

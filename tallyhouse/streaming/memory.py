"""Table-backed keyed state with no TTL.

Spark's per-key stateful functions would send every row of a hot key through a single Python task. Instead, each
batch is first aggregated or sliced with standard DataFrame operations, and only then compared with the stored
state for its keys. Results are independent of micro-batch boundaries.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.timeline import Timeline, greatest
from tallyhouse.operators.versions import earliest
from tallyhouse.sinks.tables import StoredTable, Table


def _get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, avoiding a full sort on keys that mostly share a prefix.

    Spark can use hash aggregation for numeric and date values. Other types require a sort, which is faster with a
    hash of the key as the leading column.
    """
    dtypes = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    if [dtypes.get(name) for name in order] == ["bigint"] and set(dtypes.values()) <= {
        "bigint",
        "date",
    }:
        sort_key = F.coalesce(order[0], F.lit(-(2**63)))
        return (
            rows.groupBy(*keys)
            .agg(*(F.min_by(name, sort_key).alias(name) for name in dtypes))
            .select(*rows.columns)
        )
    return earliest(
        rows.withColumn("_hash", F.hash(*keys)), ["_hash", *keys], order
    ).drop("_hash")


def first_seen_table(
    name: str, schema: str, key: tuple[str, ...], order: Sequence[str]
) -> Table:
    """Define a table that keeps the earliest row per key."""
    return Table(
        name,
        schema,
        key=key,
        merge=partial(_get_earliest_per_key, keys=key, order=order),
    )


def _parse_column_names(flat_schema: str) -> tuple[str, ...]:
    return tuple(column.split()[0] for column in flat_schema.split(","))


def distinct_table(name: str, schema: str) -> Table:
    """Define a table that deduplicates on all columns. ``schema`` must be flat."""
    return Table(
        name,
        schema,
        key=_parse_column_names(schema),
        merge=lambda rows: rows.distinct(),
    )


def counter_table(name: str, key_schema: str, count_col: str) -> Table:
    """Define a table that sums the signed ``count_col`` per key. ``key_schema`` must be flat."""
    key = _parse_column_names(key_schema)

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(F.sum(count_col).alias(count_col))

    return Table(name, f"{key_schema}, {count_col} bigint", key=key, merge=sum_counts)


def upsert_and_diff(
    state: StoredTable,
    rows: DataFrame,
    batch_id: int,
    scope_cols: Sequence[str] | None = None,
    describe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert rows into a keyed table and return the changelog, with ``sign`` 1 for inserts and -1 for retractions.

    ``describe`` may add columns derived from other state rows with the same ``scope_cols``, which default to the
    table key. A row whose derived columns change is retracted and reinserted.
    """
    state.upsert(rows, batch_id)
    batch_df = state.batch(batch_id)
    if not state.has_batches(before=batch_id):
        return describe(batch_df).withColumn("sign", F.lit(1))
    previous_df = state.read(
        before=batch_id, keys=batch_df.select(*scope_cols or state.table.key)
    )
    before_df = describe(previous_df)
    after_df = describe(state.table.merged(previous_df.unionByName(batch_df)))
    signed_df = after_df.withColumn("sign", F.lit(1)).unionByName(
        before_df.withColumn("sign", F.lit(-1))
    )
    return (
        signed_df.groupBy(*after_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .where(F.col("sign") != 0)
    )


def upsert_and_fetch(state: StoredTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Upsert rows into a keyed table and return the updated state for their keys."""
    state.upsert(rows, batch_id)
    batch_df = state.batch(batch_id)
    if not state.has_batches(before=batch_id):
        return batch_df
    return state.read(before=batch_id + 1, keys=batch_df.select(*state.table.key))


def with_previous_version(
    state: StoredTable, rows: DataFrame, batch_id: int, is_version: str = "true"
) -> DataFrame:
    """Add ``previous``: the highest version of each row's key across prior batches and preceding rows, or null.

    ``state`` stores the latest version per key, and its columns become the fields of ``previous``. Rows that do not
    match the ``is_version`` predicate look up the version without updating it. ``rows`` should be cached.
    """
    key, order = state.table.key, state.table.version
    state.upsert(rows.where(is_version), batch_id)
    state_df = state.read(before=batch_id, keys=rows.select(*key))
    payload_cols = [name for name in state_df.columns if name not in (*key, *order)]
    version = F.struct(*order, *payload_cols)
    combined_df = rows.withColumns(
        {"_fresh": F.lit(1), "_version": F.when(F.expr(is_version), version)}
    ).unionByName(
        state_df.select(
            *key, *order, F.lit(0).alias("_fresh"), version.alias("_version")
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(combined_df, key, ["_fresh", *order]).look_back(
        previous=greatest("_version")
    )
    return timeline.rows.where(F.col("_fresh") == 1).drop("_fresh", "_version")

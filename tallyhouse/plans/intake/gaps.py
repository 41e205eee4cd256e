"""Detect gaps in the CDC history of each row, to identify tables that lost messages and need a reload.

Every update and delete carries a before image of its row. If it does not match the after image of the previous
change, a message between the two was lost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.operators.timeline import Timeline, nearest_non_null
from tallyhouse.operators.versions import earliest
from tallyhouse.sources.changes import is_row_change, row_id
from tallyhouse.sources.inputs import Inputs

_SOURCE_ROW_KEY = ("source_table", "row_id")
# Assumed order of changes to the same row within the same second.
_INSERT, _UPDATE, _DELETE = range(3)


def _sorted_non_null_entries(map_col: str) -> Column:
    """Return a map's sorted non-null entries, so comparisons ignore field order and treat missing fields as null."""
    entries = F.filter(F.map_entries(map_col), lambda entry: entry["value"].isNotNull())
    return F.coalesce(F.sort_array(entries), F.array())


def _with_before_after_images(changes: DataFrame) -> DataFrame:
    """Deduplicate row changes and add their ``before`` and ``after`` images."""
    kind = (
        F.when(F.col("type") == "update", _UPDATE)
        .when(F.col("type") == "delete", _DELETE)
        .otherwise(_INSERT)
    )
    event_cols = {"source_table": F.col("table"), "row_id": row_id(), "kind": kind}
    events = (
        changes.where(is_row_change())
        .withColumns(event_cols)
        .dropna(subset=_SOURCE_ROW_KEY)
    )
    events = events.withColumns(
        {
            "after": _sorted_non_null_entries("data"),
            "replaced": _sorted_non_null_entries("old"),
        }
    )

    unchanged = F.filter(
        "after", lambda entry: ~F.map_contains_key("old", entry["key"])
    )
    pre_update = F.when(
        (F.col("kind") == _UPDATE) & F.col("old").isNotNull(),
        F.concat(unchanged, "replaced"),
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("type", "after", "replaced")), 256))
    events = events.select(
        *_SOURCE_ROW_KEY,
        "ts",
        "kind",
        "msg_id",
        "after",
        F.coalesce(pre_update, "after").alias("before"),
        digest.alias("sha"),
    )
    return earliest(events, [*_SOURCE_ROW_KEY, "ts", "sha"], ["msg_id"])


def find_history_gaps(changes: DataFrame) -> DataFrame:
    """Return the timestamped updates and deletes that are inconsistent with the previous change to the row.

    ``problem`` is ``no_history`` if there is no earlier change, ``after_delete`` if the row was already deleted, or
    ``mismatch`` if the before image differs from the previous after image in ``differing_ct`` fields.
    """
    timeline = Timeline.of(
        materialize(_with_before_after_images(changes)),
        _SOURCE_ROW_KEY,
        ["ts", "kind", "msg_id"],
    )
    events = timeline.look_back(
        previous=nearest_non_null(F.struct("msg_id", "kind", "after"))
    ).rows
    image_cols = ("before", "previous.after")
    diff_count = F.size(
        F.array_union(
            F.array_except(*image_cols)["key"],
            F.array_except(*reversed(image_cols))["key"],
        )
    )
    problem = (
        F.when(F.col("previous").isNull(), "no_history")
        .when(F.col("previous.kind") == _DELETE, "after_delete")
        .when(diff_count > 0, "mismatch")
    )
    gaps = (
        events.where(F.col("kind") != _INSERT)
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )
    return gaps.select(
        "msg_id",
        *_SOURCE_ROW_KEY,
        "problem",
        F.col("previous.msg_id").alias("previous_msg_id"),
        F.when(F.col("problem") == "mismatch", diff_count).alias("differing_ct"),
    )


def cdc_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC events that follow a lost message for the same row."""
    return find_history_gaps(Inputs(spark, data_dir).timed_changes())

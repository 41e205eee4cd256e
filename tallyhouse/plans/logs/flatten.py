"""Flatten the impressions (``displays``) and user actions in log records into typed rows.

Fields from ``common`` and ``page`` take precedence over an array element's own fields, so a page's item, if
present, overrides the element's item.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import get_merged_field
from tallyhouse.functions.values import quantity
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.logs import MAP_TYPED_FIELDS, explode_elements

_CONTEXT_FIELDS = ("mid", "uid", "ch", "page_id")


def _read_exploded_elements(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return explode_elements(
        Inputs(spark, data_dir).log_records(MAP_TYPED_FIELDS, having=(name,)), name
    )


def _merged_field(name: str) -> Column:
    return get_merged_field(
        name, F.col("element"), F.col("common"), F.col("page")
    ).alias(name)


def log_display_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per impression, with the timestamp of its log record."""
    ts = get_merged_field(
        "ts", F.create_map(F.lit("ts"), F.col("ts").cast("string")), F.col("page")
    )
    return _read_exploded_elements(spark, data_dir, "displays").select(
        "msg_id",
        "pos",
        *map(
            _merged_field,
            (*_CONTEXT_FIELDS, "display_type", "item", "item_type", "pos_id"),
        ),
        quantity(_merged_field("order")).alias("display_order"),
        ts.try_cast("bigint").alias("ts"),
    )


def log_action_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user action, with the action's own timestamp."""
    return _read_exploded_elements(spark, data_dir, "actions").select(
        "msg_id",
        "pos",
        *map(_merged_field, (*_CONTEXT_FIELDS, "action_id", "item", "item_type")),
        F.from_json("element_text", "ts bigint")["ts"].alias("ts"),
    )

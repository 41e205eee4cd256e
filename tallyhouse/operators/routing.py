"""Derive routing rules from the configuration history and apply them to database changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import keep_fields
from tallyhouse.operators.versions import latest
from tallyhouse.sources.changes import is_coupon_applied, is_coupon_spent
from tallyhouse.sources.rules import RULE_FIELDS

# The exact sink_extend values that a fact rule uses to select a coupon lifecycle event.
COUPON_ORDERED_CONDITION = (
    '{"data": {"coupon_status": "1402"}, "old": {"coupon_status": "1401"}}'
)
COUPON_SPENT_CONDITION = '{"data": {"used_time": "not null"}}'

_RULE_KEY_COLUMNS = ("sink_type", "source_table", "source_type", "condition")


def rule_entries(history: DataFrame) -> DataFrame:
    """Extract the rule from each history entry: the before image for a delete, otherwise the after image."""
    rule = F.when(F.col("op") == "d", F.col("before_row")).otherwise(F.col("after_row"))
    entries = history.select(
        "change_id", "change_time", "op", rule.alias("rule")
    ).where(F.col("rule").isNotNull())
    # In a dimension rule, sink_extend is a storage hint and is not part of the rule's key.
    condition = F.when(
        F.col("rule.sink_type") == "dwd", F.coalesce("rule.sink_extend", F.lit(""))
    )
    return entries.select(
        "change_id", "change_time", "op", "rule.*", condition.alias("condition")
    )


def get_active_rules(history: DataFrame) -> DataFrame:
    """Return the latest version of each rule, excluding deleted rules."""
    latest_entries = latest(rule_entries(history), _RULE_KEY_COLUMNS, ["change_id"])
    return latest_entries.where(F.col("op") != "d").select(
        "change_id", *RULE_FIELDS, "condition"
    )


def get_rule_validity_periods(history: DataFrame) -> DataFrame:
    """Return every rule version, valid from ``change_time`` (inclusive) to ``replaced_time`` (exclusive)."""
    later_versions_window = (
        Window.partitionBy(*_RULE_KEY_COLUMNS)
        .orderBy(F.desc("change_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = rule_entries(history).withColumn(
        "replaced_time", F.min("change_time").over(later_versions_window)
    )
    return periods.where(F.col("op") != "d")


def defines_dimension() -> Column:
    """Check whether a rule has the fields required to create a dimension table."""
    return (
        (F.col("sink_type") == "dim")
        & F.col("sink_table").isNotNull()
        & F.col("sink_columns").isNotNull()
    )


def get_dimension_rules(history: DataFrame) -> DataFrame:
    """Return the latest active rule for each dimension table."""
    rules = get_active_rules(history).where(
        defines_dimension() & (F.col("source_type") == "ALL")
    )
    return latest(rules, ["sink_table"], ["change_id"])


def filter_routable(validated_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop accepted changes for tables that no rule references. Rejected messages are kept."""
    source_tables = rules.agg(F.collect_set("source_table")).first()[0]
    return validated_df.where(
        F.col("table").isin(source_tables) | (F.col("verdict") != "ok")
    )


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join accepted changes to their matching rules, adding ``pk`` and pruning ``data`` to each rule's columns."""
    condition = F.when(is_coupon_applied(), COUPON_ORDERED_CONDITION).when(
        is_coupon_spent(), COUPON_SPENT_CONDITION
    )
    matches_dimension_rule = (F.col("sink_type") == "dim") & (
        F.col("source_type") == "ALL"
    )
    matches_fact_rule = (
        (F.col("sink_type") == "dwd")
        & (F.col("source_type") == F.col("type"))
        & (F.col("condition") == condition.otherwise(""))
    )
    rules = rules.withColumn("_kept", F.split("sink_columns", ","))
    matched_df = changes.join(
        rules,
        (F.col("table") == F.col("source_table"))
        & (matches_dimension_rule | matches_fact_rule),
    )
    pk = F.col("data")[F.coalesce("sink_pk", F.lit("id"))]
    return (
        matched_df.withColumn("pk", pk)
        .withColumn("data", keep_fields("data", "_kept"))
        .drop("_kept")
    )


def route_on_arrival(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Route each change using the rules that were active at its ``msg_time``."""
    arrival_time = F.col("msg_time")
    not_replaced = F.col("replaced_time").isNull() | (
        arrival_time < F.col("replaced_time")
    )
    return route(changes, get_rule_validity_periods(history)).where(
        (F.col("change_time") <= arrival_time) & not_replaced
    )

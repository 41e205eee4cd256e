"""Schema evolution: replay the configuration history against a dimension store, preserving existing rows."""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.operators.routing import defines_dimension, rule_entries
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.dimension_store import DimensionStore, Shape
from tallyhouse.sources.inputs import STORED_DIMENSIONS, Inputs
from tallyhouse.warehouse import Warehouse

_JOURNAL_SCHEMA = """
    change_id bigint, sink_table string, action string, pk_column string, column_list string, row_count bigint"""


class _JournalRecord(NamedTuple):
    change_id: int
    sink_table: str
    action: str
    pk_column: str
    column_list: str | None = None
    row_count: int | None = None


def _apply_entry(store: DimensionStore, entry: Row) -> _JournalRecord:
    name = entry.sink_table
    schema = Shape.of_rule(entry)
    if entry.op == "d":
        store.drop(name)
        return _JournalRecord(entry.change_id, name, "drop", schema.key)
    if store.find(name) is None:
        action = "create"
    else:
        action = "reshape" if entry.op == "u" else "keep"
    if action != "keep":
        store.define(name, schema)
    table_df = store.find(name).read()
    return _JournalRecord(
        entry.change_id,
        name,
        action,
        schema.key,
        ",".join(table_df.columns),
        table_df.count(),
    )


def copy_stored_dimensions(inputs: Inputs, store: DimensionStore) -> None:
    """Seed an empty store with the stored dimension snapshots."""

    def copy_dimension(name: str) -> None:
        store.define(name, Shape(list(STORED_DIMENSIONS[name])), inputs.stored(name))

    run_concurrently(inputs.spark, copy_dimension, STORED_DIMENSIONS)


def apply_schema_changes(store: DimensionStore, history: DataFrame) -> DataFrame:
    """Create, alter and drop tables entry by entry, and return a journal of the table state after each entry.

    Entries are table-level commands, so there are few enough to collect to the driver. Spark rewrites the tables.
    """
    spark = history.sparkSession
    entries = rule_entries(history).where(defines_dimension()).collect()
    entries.sort(key=lambda entry: (entry.sink_table, entry.change_id))
    entries_by_table = [
        list(group) for _, group in groupby(entries, key=lambda entry: entry.sink_table)
    ]
    journals = run_concurrently(
        spark,
        lambda group: [_apply_entry(store, entry) for entry in group],
        entries_by_table,
    )
    return spark.createDataFrame(
        sorted(record for journal in journals for record in journal), _JOURNAL_SCHEMA
    )


def dim_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each configuration entry to a copy of the stored dimensions and return the journal."""
    warehouse = Warehouse.scratch(spark, data_dir)
    copy_stored_dimensions(warehouse.inputs, warehouse.dimension_store())
    return apply_schema_changes(
        warehouse.dimension_store(), warehouse.inputs.rule_history()
    )

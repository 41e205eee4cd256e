"""Dimension table synchronization from database change events."""

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.routing import get_dimension_rules, route, filter_routable
from tallyhouse.operators.versions import latest
from tallyhouse.session import create_empty_df, run_concurrently
from tallyhouse.sinks.dimension_store import Dimension, Shape
from tallyhouse.sources.inputs import STORED_DIMENSIONS
from tallyhouse.streaming.job import Job
from tallyhouse.warehouse import DIMENSION_JOB, Warehouse

_COLUMN_VALUE_SCHEMA = (
    "sink_table string, pk string, column_name string, column_value string"
)


class DimensionSync(Job):
    """Upserts database changes into the dimension tables defined by the routing rules.

    Each table is seeded from the stored dimension of the same name. The latest message for a key replaces the row.
    Deletes are ignored because historical facts still reference the row. Rule changes apply from the next batch.
    """

    name = DIMENSION_JOB

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._rules_at_start: list[pa.Table] = []

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        rules = self._current_rules()
        self._align_tables(rules)
        # The first batch of a backlog runs immediately, so cache the rules to avoid replaying their history again.
        self._rules_at_start = [] if self.settings.live else [rules]
        return super().start(until_caught_up)

    def source(self) -> DataFrame:
        return self.streams.checked_changes()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rules = (
            self._rules_at_start.pop()
            if self._rules_at_start
            else self._current_rules()
        )
        dimensions = self._align_tables(rules)
        rules_df = self.spark.createDataFrame(rules)
        with self.accepted(filter_routable(batch_df, rules_df), batch_id) as changes:
            records = (
                route(changes, rules_df)
                .select("sink_table", "pk", "msg_id", "data")
                .dropna(subset="pk")
            )
            latest_records = latest(records, ["sink_table", "pk"], ["msg_id"])
            self.warehouse.dimension_store().upsert(
                dimensions, latest_records, batch_id
            )

    def result(self) -> DataFrame:
        unpivoted_dfs = (
            dimension.records().select(
                F.lit(dimension.name).alias("sink_table"),
                "pk",
                F.explode("data").alias("column_name", "column_value"),
            )
            for dimension in self.warehouse.dimension_store().dimensions()
        )
        return union_all(
            [create_empty_df(self.spark, _COLUMN_VALUE_SCHEMA), *unpivoted_dfs]
        )

    def outputs(self) -> dict[str, DataFrame]:
        return {
            dimension.name: dimension.read()
            for dimension in self.warehouse.dimension_store().dimensions()
        }

    def _current_rules(self) -> pa.Table:
        """Snapshot the rules, one row per table, so a mid-batch edit cannot make schemas and routing inconsistent."""
        return get_dimension_rules(self.inputs.rule_history()).toArrow()

    def _align_tables(self, rules: pa.Table) -> dict[str, Dimension]:
        """Create, alter and drop tables so the store matches the rules. Expects one rule per table."""
        store = self.warehouse.dimension_store()
        existing = {dimension.name: dimension for dimension in store.dimensions()}

        def sync_table(rule: Row) -> Dimension:
            name = rule.sink_table
            schema = Shape.of_rule(rule)
            if name in existing and existing[name].shape == schema:
                return existing[name]
            return store.define(
                name,
                schema,
                self.inputs.stored(name) if name in STORED_DIMENSIONS else None,
            )

        rule_rows = [Row(**rule) for rule in rules.to_pylist()]
        synced = {
            dimension.name: dimension
            for dimension in run_concurrently(self.spark, sync_table, rule_rows)
        }
        for name in existing.keys() - synced.keys():
            store.drop(name)
        return synced


def dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all changes and return the dimension tables unpivoted to one row per table, key and column."""
    return DimensionSync.run_once(spark, data_dir).result()

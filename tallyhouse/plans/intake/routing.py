"""Route CDC events to sink tables using configured rules, so adding an output requires no code change."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.routing import (
    route,
    route_on_arrival,
    rule_entries,
    get_active_rules,
    filter_routable,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.job import Job

ROUTED_SCHEMA = """
    msg_id bigint, change_id bigint, sink_table string, sink_type string, op_type string, data map<string,string>"""


class _RoutingJob(Job):
    @abstractmethod
    def routed(self, changes: DataFrame, rule_history: DataFrame) -> DataFrame:
        """Match valid CDC events to routing rules."""

    def source(self) -> DataFrame:
        return self.streams.checked_changes()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        record = F.struct(
            "msg_id",
            "change_id",
            "sink_table",
            "sink_type",
            F.col("type").alias("op_type"),
            "data",
        )
        rule_history = self.inputs.rule_history()
        with self.accepted(
            filter_routable(batch_df, rule_entries(rule_history)), batch_id
        ) as changes:
            routed = self.routed(changes, rule_history)
            self.publish_routed(
                routed.select("sink_table", F.to_json(record).alias("value")), batch_id
            )

    def result(self) -> DataFrame:
        return self.fan_out().read_all(ROUTED_SCHEMA)

    def outputs(self) -> dict[str, DataFrame]:
        return {
            name: self.fan_out().records(name, ROUTED_SCHEMA).read()
            for name in self.fan_out().names()
        }


class RoutedFacts(_RoutingJob):
    """Routes CDC events to fact tables using the active rules, keeping only the configured fields."""

    name = "routed_facts"

    def routed(self, changes: DataFrame, rule_history: DataFrame) -> DataFrame:
        return route(
            changes, get_active_rules(rule_history).where(F.col("sink_type") == "dwd")
        )


class RoutingOnArrival(_RoutingJob):
    """Routes each CDC event using the dimension and fact rules that were active at its arrival time."""

    name = "route_by_live_config"

    def routed(self, changes: DataFrame, rule_history: DataFrame) -> DataFrame:
        return route_on_arrival(changes, rule_history)


def config_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active routing rules, each with the history entry that set it."""
    return get_active_rules(Inputs(spark, data_dir).rule_history()).drop("condition")


def routed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field routed to a fact table."""
    records = RoutedFacts.run_once(spark, data_dir).result()
    return records.select(
        "msg_id", "sink_table", F.explode("data").alias("column_name", "column_value")
    )


def route_by_live_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched rule, sink table and retained field count for each routed CDC event."""
    return (
        RoutingOnArrival.run_once(spark, data_dir)
        .result()
        .withColumn("field_count", F.size("data"))
        .drop("data")
    )

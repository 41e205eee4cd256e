"""Four ways to consume the upsert changelog of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_to_timestamp
from tallyhouse.functions.values import zero_if_null
from tallyhouse.operators.changelog import compute_deltas, retract_and_add
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.line_changelog import AMOUNT_COLUMNS
from tallyhouse.streaming.job import Job
from tallyhouse.streaming.memory import with_previous_version

_SPLIT_AMOUNTS_SCHEMA = ", ".join(
    f"{name} decimal(16,2)" for name in AMOUNT_COLUMNS.values()
)
_SUMMABLE_AMOUNTS_SCHEMA = ", ".join(f"{name} decimal(38,2)" for name in AMOUNT_COLUMNS)

LATEST_VERSIONS = Table(
    "last_versions",
    "id string, msg_id bigint, sku_id string, ts bigint, "
    + ", ".join(f"{name} decimal(16,2)" for name in AMOUNT_COLUMNS),
    key=("id",),
    version=("msg_id",),
)


class VersionReader(Job):
    """Base job that compares each order line version with the previous one, using state that survives restarts."""

    rereads_rows = True

    def with_predecessors(self, versions: DataFrame, batch_id: int) -> DataFrame:
        return with_previous_version(self.state(LATEST_VERSIONS), versions, batch_id)

    def added_amounts(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Return each version with its amounts as deltas from the line's previous version."""
        return compute_deltas(
            self.with_predecessors(versions, batch_id), AMOUNT_COLUMNS
        )


class CurrentLines(Job):
    """Materializes the changelog by upserting the latest version of each line and applying tombstones as deletes."""

    name = "changelog_latest"
    output = Table(
        "dwd_storefront_order_line",
        f"""id string, msg_id bigint, order_id string, user_id string, sku_id string, province_id string,
        activity_id string, coupon_id string, sku_num int, {_SPLIT_AMOUNTS_SCHEMA}, ts bigint, present boolean""",
        key=("id",),
        version=("msg_id",),
    )

    def source(self) -> DataFrame:
        return self.output.conform(
            self.streams.line_messages().withColumn("id", F.col("msg_key"))
        )


class AppendedVersions(Job):
    """Appends every version as a typed row, and skips tombstones."""

    name = "changelog_append_rows"
    output = Table(
        "dwd_storefront_line_version",
        f"""msg_id bigint, id string, order_id string, user_id string, sku_id string, sku_name string,
        province_id string, sku_num int, {_SPLIT_AMOUNTS_SCHEMA}, event_time timestamp""",
    )

    def source(self) -> DataFrame:
        discounts = {
            name: zero_if_null(name)
            for name in ("split_activity_amount", "split_coupon_amount")
        }
        return (
            self.streams.line_messages()
            .where("present")
            .withColumns({**discounts, "event_time": seconds_to_timestamp("ts")})
        )


class LineDeltas(VersionReader):
    """Converts successive versions of an order line into additive deltas."""

    name = "changelog_delta"
    output = Table(
        "dwd_storefront_line_delta",
        f"msg_id bigint, id string, sku_id string, ts bigint, {_SUMMABLE_AMOUNTS_SCHEMA}",
    )

    def source(self) -> DataFrame:
        return LATEST_VERSIONS.conform(self.streams.line_versions())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.publish(self.added_amounts(batch_df, batch_id), batch_id)


class LineRetractions(VersionReader):
    """Converts each order line update into a row that retracts the old version and a row that adds the new one."""

    name = "changelog_retract_pairs"
    output = Table(
        "dwd_storefront_line_retraction",
        f"msg_id bigint, sign int, id string, sku_id string, ts bigint, {_SUMMABLE_AMOUNTS_SCHEMA}",
    )

    def source(self) -> DataFrame:
        return LATEST_VERSIONS.conform(self.streams.line_versions())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.publish(
            retract_and_add(
                self.with_predecessors(batch_df, batch_id),
                AMOUNT_COLUMNS,
                ["sku_id", "ts"],
            ),
            batch_id,
        )


def changelog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line, excluding deleted lines."""
    return CurrentLines.run_once(spark, data_dir).result()


def changelog_append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order line, with null discounts replaced by zero."""
    return AppendedVersions.run_once(spark, data_dir).result()


def changelog_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount deltas for each version; a line's deltas sum to its latest amounts."""
    return LineDeltas.run_once(spark, data_dir).result()


def changelog_retract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed rows that sum to the latest line amounts per SKU, even when a line's SKU changes."""
    return LineRetractions.run_once(spark, data_dir).result()

"""SCD Type 2 history of each product's name, trademark and price, with a validity period per version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import having_keys
from tallyhouse.operators.timeline import Timeline, nearest_non_null, total
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.changes import is_row_change, field, fields
from tallyhouse.streaming.job import Job

_TRACKED_COLUMNS = ("sku_name", "tm_id", "price")

PRODUCT_STATES = Table(
    "product_states",
    "sku_id string, ts bigint, msg_id bigint, state struct<sku_name string, tm_id string, price string>",
    key=("sku_id", "ts"),
    version=("msg_id",),
)


def version_periods(states: DataFrame) -> DataFrame:
    """Collapse consecutive equal product states into versions. Null ``state`` means deleted; null ``ts`` sorts first."""
    timeline = Timeline.of(states, ["sku_id"], ["ts"]).look_back(
        before=nearest_non_null(F.struct("state"))
    )
    transitions = timeline.where(~F.col("state").eqNullSafe(F.col("before.state")))
    numbered = transitions.look_back(
        earlier_versions=total(F.col("state").isNotNull().cast("int"))
    )
    periods = numbered.look_ahead(valid_to=nearest_non_null("ts")).rows.where(
        F.col("state").isNotNull()
    )
    return periods.select(
        "sku_id",
        (F.col("earlier_versions") + 1).alias("version"),
        "state.*",
        F.col("ts").alias("valid_from"),
        "valid_to",
    )


class ProductHistory(Job):
    """Maintains product history. A late-arriving change rewrites only the affected product's history."""

    name = "sku_dimension_history"
    output = Table(
        "dim_sku_history",
        """sku_id string, version int, sku_name string, tm_id string, price string, valid_from bigint,
        valid_to bigint, present boolean, revision bigint""",
        key=("sku_id", "version"),
        version=("revision", "present"),
    )
    bookkeeping = ("revision",)

    def source(self) -> DataFrame:
        changes = self.streams.timed_changes("sku_info").where(
            is_row_change() & field("id").isNotNull()
        )
        state = F.when(F.col("type") != "delete", F.struct(*fields(*_TRACKED_COLUMNS)))
        return changes.select(
            field("id").alias("sku_id"), "ts", "msg_id", state.alias("state")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.state(PRODUCT_STATES)
        history = self.table()
        changes.upsert(batch_df, batch_id)
        snapshot = self.inputs.stored("dim_sku_info").select(
            F.col("id").alias("sku_id"), F.struct(*_TRACKED_COLUMNS).alias("state")
        )
        changed_keys = None
        if history.has_batches(before=batch_id):
            changed_keys = changes.batch(batch_id).select("sku_id")
            snapshot = having_keys(snapshot, changed_keys)
        states = changes.read(before=batch_id + 1, keys=changed_keys).unionByName(
            snapshot, allowMissingColumns=True
        )
        current = version_periods(states).withColumn("present", F.lit(True))
        tombstones = (
            history.read(before=batch_id, keys=changed_keys)
            .drop("revision")
            .withColumn("present", F.lit(False))
        )
        self.publish_merged(
            current.unionByName(tombstones).withColumn("revision", F.lit(batch_id)),
            batch_id,
        )


def sku_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered versions of every product, each valid from its commit time until the next change."""
    return ProductHistory.run_once(spark, data_dir).result()

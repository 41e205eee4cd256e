"""Single entry point for all of the warehouse's data sources."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import changes, line_changelog, logs
from tallyhouse.sources.kafka import KafkaTopics
from tallyhouse.sources.messages import (
    prefilter_messages,
    observe_arrivals,
    read_messages,
)
from tallyhouse.sources.rules import RULE_HISTORY_SCHEMA, decode_rule_history
from tallyhouse.sources.store import JdbcTables

LOG_TOPIC = "ods_log"
CHANGE_TOPIC = "ods_db"
LINE_TOPIC = "order_detail_changelog"
RULE_TABLE = "table_process"

# Compressed messages expand 10-20x when parsed, and a batch may be cached.
BATCH_BYTES_PER_CORE = 16 << 20
_COMPRESSED_MESSAGE_BYTES = 64

# Columns of each stored table, primary key first. All columns are strings.
STORED_DIMENSIONS = {
    "dim_sku_info": ("id", "sku_name", "spu_id", "tm_id", "category3_id", "price"),
    "dim_spu_info": ("id", "spu_name"),
    "dim_base_trademark": ("id", "tm_name"),
    "dim_base_category1": ("id", "name"),
    "dim_base_category2": ("id", "name", "category1_id"),
    "dim_base_category3": ("id", "name", "category2_id"),
    "dim_base_province": ("id", "name", "area_code"),
}
STORED_TABLES = {**STORED_DIMENSIONS, "base_dic": ("dic_code", "dic_name")}


@dataclass(frozen=True)
class Inputs:
    """Input topics and stored tables, read from ``<folder>/<name>.parquet`` unless Kafka or JDBC provides them.

    Stored tables are re-read on every call, so a running job sees their current contents in each
    micro-batch. ``rule_topic`` names a topic of configuration changes to use instead of the rule table.
    A backlog is split into separately committed micro-batches of about ``batch_bytes`` of compressed messages
    (default: ``BATCH_BYTES_PER_CORE`` per core). A single file is never split across batches.
    """

    spark: SparkSession
    folder: str
    database: str = "shop"
    kafka: KafkaTopics | None = None
    jdbc: JdbcTables | None = None
    rule_topic: str | None = None
    batch_bytes: int | None = None
    streaming: bool = False
    observed: bool = False

    def as_streams(self, observed: bool = False) -> "Inputs":
        """Return a copy that reads topics as streams. If ``observed``, each reports its latest arrival time."""
        return replace(self, streaming=True, observed=observed)

    def batch_limit(self) -> int:
        return (
            self.batch_bytes
            or BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def messages(self, topic: str) -> DataFrame:
        if self.kafka:
            batch_records = max(self.batch_limit() // _COMPRESSED_MESSAGE_BYTES, 1)
            messages = self.kafka.read(self.spark, topic, self.streaming, batch_records)
        else:
            messages = read_messages(
                self.spark, self.path(topic), self.streaming, self.batch_limit()
            )
        return observe_arrivals(messages) if self.observed else messages

    def stored(self, table: str) -> DataFrame:
        """Read a dimension's initial snapshot (before any CDC events) or the code lookup table."""
        columns = STORED_TABLES[table]
        if self.jdbc and table in self.jdbc.names:
            return self.jdbc.read(self.spark, table).select(
                *(F.col(column).cast("string").alias(column) for column in columns)
            )
        return self.spark.read.schema(
            ", ".join(f"{column} string" for column in columns)
        ).parquet(self.path(table))

    def dictionary(self) -> DataFrame:
        return self.stored("base_dic")

    def rule_history(self) -> DataFrame:
        if self.rule_topic:
            return decode_rule_history(self.messages(self.rule_topic))
        return self.spark.read.schema(RULE_HISTORY_SCHEMA).parquet(
            self.path(RULE_TABLE)
        )

    def checked_logs(self, fields: str = logs.BASIC_FIELDS) -> DataFrame:
        return logs.validate_logs(self.messages(LOG_TOPIC), fields)

    def log_records(
        self, fields: str = logs.BASIC_FIELDS, having: tuple[str, ...] = ()
    ) -> DataFrame:
        """Return valid log records. Messages with none of the ``having`` terms may be dropped before parsing."""
        messages = self.messages(LOG_TOPIC)
        return logs.log_records(
            prefilter_messages(messages, *having) if having else messages, fields
        )

    def page_views(self, having: tuple[str, ...] = ()) -> DataFrame:
        return logs.page_views(self.log_records(having=having))

    def searches(self) -> DataFrame:
        return (
            self.page_views(having=("keyword",))
            .where(logs.is_search())
            .withColumnRenamed("item", "phrase")
        )

    def product_page_views(self) -> DataFrame:
        """Return product detail page views, including those without a SKU ID."""
        return self.page_views(having=("good_detail",)).where(logs.is_product_page())

    def product_views(self) -> DataFrame:
        return (
            self.product_page_views()
            .where(logs.is_product_view())
            .withColumnRenamed("item", "sku_id")
        )

    def checked_changes(self) -> DataFrame:
        return changes.validate_changes(self.messages(CHANGE_TOPIC), self.database)

    def changes(self, *tables: str) -> DataFrame:
        return changes.filter_table_changes(
            self.messages(CHANGE_TOPIC), self.database, *tables
        )

    def timed_changes(self, *tables: str) -> DataFrame:
        """Return CDC events with a non-null commit timestamp."""
        return self.changes(*tables).where(F.col("ts").isNotNull())

    def line_messages(self) -> DataFrame:
        return line_changelog.line_messages(self.messages(LINE_TOPIC))

    def line_versions(self) -> DataFrame:
        return line_changelog.line_versions(self.messages(LINE_TOPIC))

    def current_lines(self, *columns: str) -> DataFrame:
        return line_changelog.current_lines(self.messages(LINE_TOPIC), *columns)

"""Sinks that replicate job output to external systems.

A batch is sent after it is committed to its table, and resent with identical rows on retry or replay.
Delivery is effectively exactly-once for JDBC and at-least-once for Kafka.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import snake_case_columns
from tallyhouse.sinks.tables import Table


class ExternalSink(ABC):
    """Receives batches from tables whose names match the glob pattern ``tables``."""

    tables: str

    def accepts(self, table: Table) -> bool:
        return fnmatchcase(table.name, self.tables)

    @abstractmethod
    def send(self, table: Table, df: DataFrame) -> None:
        """Write rows from one table to the sink."""

    def send_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write one batch, which a previous attempt may have partially or fully written."""
        self.send(table, df)


def to_kafka_records(table: Table, df: DataFrame) -> DataFrame:
    """Convert to ``topic``, ``key`` and JSON ``value``. Keyed tables become upsert topics; deletes, tombstones."""
    key = F.concat_ws(":", *table.key) if table.key else F.lit(None).cast("string")
    value = (
        F.col("value")
        if "value" in df.columns
        else F.to_json(F.struct(*df.drop("present").columns))
    )
    if "present" in df.columns:
        value = F.when(F.col("present"), value)
    if "seq" in df.columns:
        # Changelog messages must stay in order, and Kafka only preserves order for a single producer.
        df = df.repartition(*table.key).sortWithinPartitions("seq")
    return df.select(
        F.lit(table.name).alias("topic"), key.alias("key"), value.alias("value")
    )


@dataclass(frozen=True)
class KafkaSink(ExternalSink):
    """Publishes each table to the topic of the same name. Requires Spark's Kafka connector on the classpath."""

    servers: str
    tables: str = "dwd_*"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, table: Table, df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka_records(table, df).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class JdbcSink(ExternalSink):
    """Appends each table to the database table of the same name, excluding the columns in ``skip``.

    Rows are tagged with their ``batch_id``, and existing rows with that id are deleted first, so retries are
    idempotent. A window's rows from different batches are deltas that sum to its total.
    """

    url: str = field(repr=False)
    tables: str = "dws_*"
    skip: tuple[str, ...] = ("dt",)
    batch_rows: int = 1024
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self, table: Table) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table.name,
            "batchsize": str(self.batch_rows),
            **self.options,
        }

    def shape(self, df: DataFrame) -> DataFrame:
        return snake_case_columns(df.drop(*self.skip))

    def send(self, table: Table, df: DataFrame) -> None:
        self.shape(df).write.format("jdbc").options(**self.writer_options(table)).mode(
            "append"
        ).save()

    def send_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # An empty write creates the table if it does not exist.
        self.send(table, batch_df.limit(0))
        self.execute(df.sparkSession, self.withdrawal(table, batch_id))
        self.send(table, batch_df)

    def withdrawal(self, table: Table, batch_id: int) -> str:
        """Build the DELETE statement for a batch. The table name is validated, as it can come from routing rules."""
        if not (table.name.isascii() and table.name.isidentifier()):
            raise ValueError(f"{table.name!r} is not a plain table name")
        return f"DELETE FROM {table.name} WHERE batch_id = {batch_id:d}"

    def execute(self, spark: SparkSession, sql: str) -> None:
        """Execute a SQL statement over JDBC."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(sql)


@dataclass(frozen=True)
class ConsoleSink(ExternalSink):
    """Prints the first rows of each batch."""

    tables: str = "*"
    shown_rows: int = 20

    def send(self, table: Table, df: DataFrame) -> None:
        print(table.name)
        df.show(self.shown_rows, truncate=False)

"""Kafka message source. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The time component of a message ID is milliseconds from 2030-01-01, clamped to +/-34 years, times _IDS_PER_MILLI.
_ID_EPOCH_MILLIS = 1_893_456_000_000
_ID_RANGE_MILLIS = 34 * 365 * 86_400_000
_IDS_PER_MILLI = 1 << 23

MAX_PARTITIONS = 256


def to_messages(
    records: DataFrame, order_by_time: bool = True, max_partitions: int = MAX_PARTITIONS
) -> DataFrame:
    """Convert Kafka records to the common message schema.

    ``msg_id`` is unique and preserves offset order within a partition. With ``order_by_time`` it also orders
    records across partitions by timestamp. This requires non-decreasing timestamps within each partition, as with
    log append times. The ID is a sum of time and offset components, so ordering is off by one millisecond for
    every ``2 ** 23 / max_partitions`` records that one partition is ahead of another.
    """
    if _IDS_PER_MILLI % max_partitions:
        raise ValueError("max_partitions must be a power of two")
    partition_limit_error = F.raise_error(
        F.lit(f"the topic has more than max_partitions = {max_partitions} partitions")
    )
    partition = F.when(
        F.col("partition") < max_partitions, F.col("partition")
    ).otherwise(partition_limit_error)
    millis = F.unix_millis("timestamp") - _ID_EPOCH_MILLIS
    millis = F.greatest(
        F.least(millis, F.lit(_ID_RANGE_MILLIS)), F.lit(-_ID_RANGE_MILLIS)
    )
    return records.select(
        (
            millis * (_IDS_PER_MILLI if order_by_time else 0)
            + F.col("offset") * max_partitions
            + partition
        ).alias("msg_id"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Reader for committed Kafka records. A job without a checkpoint starts at ``starting_offsets``.

    Topics should use broker timestamps (``message.timestamp.type=LogAppendTime``). If producers set the
    timestamps, disable ``append_times``; messages are then ordered only within their partition.
    """

    servers: str
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    append_times: bool = True
    max_partitions: int = MAX_PARTITIONS

    def reader_options(
        self, topic: str, streaming: bool, batch_records: int | None = None
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": topic,
            "startingOffsets": self.starting_offsets if streaming else "earliest",
            **(
                {"maxOffsetsPerTrigger": str(batch_records)}
                if streaming and batch_records
                else {}
            ),
            **self.options,
        }

    def read(
        self,
        spark: SparkSession,
        topic: str,
        streaming: bool,
        batch_records: int | None = None,
    ) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        records = (
            reader.format("kafka")
            .options(**self.reader_options(topic, streaming, batch_records))
            .load()
        )
        return to_messages(records, self.append_times, self.max_partitions)

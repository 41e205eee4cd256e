"""DataFrame helpers shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.session import configured

_STAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss, and clean up its shuffle files.

    Per-key aggregates are also staged before being joined back to their source rows. This gives Spark accurate size
    statistics and lets it split skewed keys, which it cannot do when a join reuses the aggregation's shuffle.
    """
    with configured(df.sparkSession, _STAGE_CONF):
        return materialize(df)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def row_key() -> Column:
    """Build a composite key from the id and text hash, to distinguish documents with null or duplicate ids."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def deterministic_uniform(seed: int | str) -> Column:
    """Hash the seed, id and text to a uniform value in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each ``row_key`` marked ``kept`` in ``keep_flags``."""
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "place")
    by_key = keep_flags.groupBy(F.col("row_key").alias(key_col))
    kept_keys = stage_to_storage(
        by_key.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")).where(
            "kept"
        )
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    kept_docs = keyed_docs.join(kept_keys.where("rows = 1"), key_col, "left_semi")
    # Deduplicating by key shuffles the text again, so only do it for keys with more than one row.
    if not (duplicate_keys := kept_keys.where("rows > 1")).isEmpty():
        tiebreaker = F.to_json(
            F.struct(*(f"`{name}`" for name in docs.columns if name != "text"))
        )
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker)
        )
        deduplicated = (
            keyed_docs.join(duplicate_keys, key_col, "left_semi")
            .withColumn(rank_col, row_number)
            .where(F.col(rank_col) == 1)
        )
        kept_docs = kept_docs.unionByName(deduplicated.drop(rank_col))
    return kept_docs.drop(key_col)

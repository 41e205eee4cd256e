"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are compared on increasingly expensive keys: length, then a prefix hash, and finally a SHA-256 of the full
content. The first two steps shuffle only a few numbers per document. Every step is an aggregation and a join, so a
heavily skewed duplicate group is pre-aggregated before the shuffle and split by adaptive query execution after it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import (
    select_id_and_text,
    filter_kept_rows,
    row_key,
    stage_to_storage,
)

WHITE_SPACE = " \t\n\v\f\r"


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from a text and return its UTF-8 bytes."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    ).cast("binary")


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key combination occurs more than once."""
    duplicate_keys = df.groupBy(*keys).count().where("count > 1").select(*keys)
    return df.join(stage_to_storage(duplicate_keys), list(keys), "left_semi")


def exact_duplicate_groups(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. Returns one row per input row
    with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``row_key``. ``prefix_bytes`` only affects performance.

    A null text is treated as empty, and null ids sort last. Duplicate rows all count towards ``group_size``, and
    exactly one row per group is ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    docs = select_id_and_text(docs).withColumn("row_key", row_key())
    content = remove_white_space(F.col("text"))
    doc_metadata = stage_to_storage(
        docs.withColumn("content", content).select(
            "row_key",
            F.monotonically_increasing_id().alias("serial"),
            F.length("text").alias("code_points"),
            F.length("content").alias("length"),
            F.xxhash64(F.substring("content", 1, prefix_bytes)).alias("prefix_hash"),
        )
    )
    length_matches = _filter_duplicate_keys(doc_metadata, "length")
    prefix_matches = _filter_duplicate_keys(length_matches, "length", "prefix_hash")
    candidate_docs = docs.join(prefix_matches, "row_key", "left_semi")
    digests = candidate_docs.select(
        "row_key", F.unhex(F.sha2(content, 256)).alias("digest")
    ).distinct()
    candidates = stage_to_storage(doc_metadata.join(digests, "row_key"))

    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(
        -F.col("code_points"),
        doc_id.isNull(),
        doc_id.alias("id"),
        "row_key.text_hash",
        "serial",
    )
    canonical = F.min(sort_key)
    groups = candidates.groupBy("digest").agg(
        canonical["id"].alias("keep_id"),
        canonical["serial"].alias("keep_serial"),
        F.count("*").alias("group_size"),
    )
    group_assignments = candidates.select("serial", "digest").join(
        stage_to_storage(groups), "digest"
    )
    is_unmatched = F.col("group_size").isNull()
    return doc_metadata.join(group_assignments, "serial", "left").select(
        doc_id.alias("doc_id"),
        F.when(is_unmatched, doc_id).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unmatched | (F.col("serial") == F.col("keep_serial"))).alias("kept"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the kept document from each of the :func:`exact_duplicate_groups`, preserving all columns."""
    return filter_kept_rows(docs, exact_duplicate_groups(docs))

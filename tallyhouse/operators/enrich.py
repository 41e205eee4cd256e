"""Enrich facts with lookups against dimension tables and the code dictionary."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OnMissing = Literal["keep", "drop", "fail"]
DimensionReader = Callable[[str], DataFrame]

MISSING_REPORT_SCHEMA = "dimension string, id string, row_count bigint"


class Lookup(NamedTuple):
    """A join from column ``key`` to the id of ``dimension``; ``columns`` maps output names to dimension columns."""

    dimension: str
    key: str
    columns: Mapping[str, str]


PRODUCT = Lookup(
    "dim_sku_info",
    "sku_id",
    {
        "sku_name": "sku_name",
        "spu_id": "spu_id",
        "trademark_id": "tm_id",
        "category3_id": "category3_id",
    },
)
SPU = Lookup("dim_spu_info", "spu_id", {"spu_name": "spu_name"})
TRADEMARK = Lookup("dim_base_trademark", "trademark_id", {"trademark_name": "tm_name"})
CATEGORY3 = Lookup(
    "dim_base_category3",
    "category3_id",
    {"category3_name": "name", "category2_id": "category2_id"},
)
CATEGORY2 = Lookup(
    "dim_base_category2",
    "category2_id",
    {"category2_name": "name", "category1_id": "category1_id"},
)
CATEGORY1 = Lookup("dim_base_category1", "category1_id", {"category1_name": "name"})
PROVINCE = Lookup("dim_base_province", "province_id", {"province_name": "name"})

PRODUCT_CHAIN = (PRODUCT, SPU, TRADEMARK, CATEGORY3, CATEGORY2, CATEGORY1)


def enrich(
    df: DataFrame,
    lookups: Sequence[Lookup],
    read_dimension: DimensionReader,
    on_missing: OnMissing = "keep",
) -> DataFrame:
    """Apply the lookups in order, so each can join on a column added by an earlier one.

    The added column ``missing`` lists the (dimension, id) of every unmatched lookup. Depending on ``on_missing``,
    unmatched rows are kept with nulls, are dropped, or fail the query.
    """
    missing_entries = []
    for lookup in lookups:
        dimension_key = f"_found_{lookup.key}"
        lookup_cols = (
            F.col(source).alias(name) for name, source in lookup.columns.items()
        )
        dimension_df = read_dimension(lookup.dimension).select(
            F.col("id").alias(dimension_key), *lookup_cols
        )
        df = df.join(dimension_df, F.col(lookup.key) == F.col(dimension_key), "left")
        missing_entry = F.struct(
            F.lit(lookup.dimension).alias("dimension"), F.col(lookup.key).alias("id")
        )
        missing_entries.append(F.when(F.col(dimension_key).isNull(), missing_entry))
    df = df.withColumn("missing", F.array_compact(F.array(*missing_entries)))
    return _apply_missing_policy(
        df.drop(*(f"_found_{lookup.key}" for lookup in lookups)), on_missing
    )


def _apply_missing_policy(df: DataFrame, on_missing: OnMissing) -> DataFrame:
    all_matched = F.size("missing") == 0
    if on_missing == "keep":
        return df
    if on_missing == "drop":
        return df.where(all_matched)
    if on_missing == "fail":
        message = F.concat(F.lit("missing dimension rows: "), F.to_json("missing"))
        return df.where(F.assert_true(all_matched, message).isNull())
    raise ValueError(f"on_missing must be keep, drop or fail, not {on_missing!r}")


def count_missing_lookups(enriched_df: DataFrame) -> DataFrame:
    """Count unmatched lookups by dimension and id. A null id means the foreign key was null."""
    return (
        enriched_df.select(F.inline("missing"))
        .groupBy("dimension", "id")
        .agg(F.count("*").alias("row_count"))
    )


def lookup_code_name(
    df: DataFrame,
    dictionary: DataFrame,
    code_col: str,
    name_col: str,
    known: str | None = None,
) -> DataFrame:
    """Look up ``code_col`` in the dictionary and add its name as ``name_col``.

    Rows with an unknown code are dropped, unless ``known`` names a boolean column to add that flags matched rows.
    """
    lookup_df = dictionary.select(
        F.col("dic_code").alias("_code"), F.col("dic_name").alias(name_col)
    )
    joined_df = df.join(
        lookup_df, F.col(code_col) == F.col("_code"), "left" if known else "inner"
    )
    return (
        joined_df.withColumn(known, F.col("_code").isNotNull()) if known else joined_df
    ).drop("_code")

"""Helpers for string columns, map columns and column names."""

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import ColumnOrName, to_column


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def keep_fields(fields: ColumnOrName, keys: ColumnOrName) -> Column:
    """Filter a map to the entries whose key is in the array ``keys``."""
    return F.map_filter(fields, lambda key, _: F.array_contains(to_column(keys), key))


def get_merged_field(key: str, *maps: Column) -> Column:
    """Return the value for ``key`` from the last map that contains it, even if that value is null."""
    value = maps[0][key]
    for map_col in maps[1:]:
        value = F.when(F.map_contains_key(map_col, key), map_col[key]).otherwise(value)
    return value


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to camelCase, e.g. ``category3_id`` to ``category3Id``."""
    return df.toDF(
        *(
            re.sub(r"_+(.)", lambda match: match[1].upper(), name.lower())
            for name in df.columns
        )
    )


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, e.g. ``category3Id`` to ``category3_id``."""
    return df.toDF(
        *(re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower() for name in df.columns)
    )

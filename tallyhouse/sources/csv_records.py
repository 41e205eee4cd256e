"""Streaming source for topics with CSV rather than JSON records."""

from pyspark.sql import DataFrame, SparkSession

# Standard CSV with quotes escaped by doubling, so any string round-trips through a file unchanged.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def stream_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a directory of CSV files as a stream. Fields that do not match ``schema`` are null."""
    return spark.readStream.schema(schema).options(**CSV_DIALECT).csv(path)

"""Parameterised queries on stored tables, and a JDBC table reader."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.text import camel_case_columns


def query_tables(
    tables: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
    row_type: str | None = None,
    camel_case: bool = False,
) -> DataFrame:
    """Run a SQL query with ``{table}`` placeholders and ``:name`` or ``?`` parameter markers.

    Parameters are bound, never interpolated into the query. ``row_type`` is a DDL schema that selects and casts
    the output columns, using their names after any camelCase conversion. Values that fail to cast become null.
    """
    spark = next(iter(tables.values())).sparkSession
    bind_values = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    )
    df = spark.sql(query, args=bind_values, **tables)
    if camel_case:
        df = camel_case_columns(df)
    if row_type is None:
        return df
    return df.select(
        *(
            df[column.name].try_cast(column.dataType).alias(column.name)
            for column in StructType.fromDDL(row_type)
        )
    )


@dataclass(frozen=True)
class JdbcTables:
    """Reader for stored tables that are loaded over JDBC rather than from files.

    ``options`` are passed to Spark's JDBC source, e.g. credentials and partitioning settings for large tables.
    """

    url: str = field(repr=False)
    names: tuple[str, ...] = ("base_dic",)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, table: str) -> dict[str, str]:
        return {"url": self.url, "dbtable": table, **self.options}

    def query_options(self, query: str) -> dict[str, str]:
        """Return options with a ``dbtable`` subquery, since Spark's ``query`` option disallows partitioned reads."""
        return self.reader_options(f"({query}) answer")

    def query(
        self, spark: SparkSession, query: str, camel_case: bool = False
    ) -> DataFrame:
        """Push ``query`` down to the database. The SQL is sent verbatim, so never build it from user input."""
        df = spark.read.format("jdbc").options(**self.query_options(query)).load()
        return camel_case_columns(df) if camel_case else df

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self.reader_options(table)).load()

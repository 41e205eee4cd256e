"""Code-to-name lookup for a CSV-formatted topic."""

from pyspark.sql import DataFrame

from tallyhouse.operators.enrich import lookup_code_name
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.csv_records import stream_csv
from tallyhouse.streaming.job import Job
from tallyhouse.warehouse import Warehouse


class CsvCodeLookup(Job):
    """Adds ``dic_name`` to the CSV records arriving in a folder, and drops those with an unknown code.

    The dictionary table is reloaded for every micro-batch to avoid stale lookups.
    """

    name = "csv_topic_lookup"

    def __init__(
        self,
        warehouse: Warehouse,
        csv_folder: str,
        schema: str,
        code_column: str = "code",
    ):
        super().__init__(warehouse)
        self.csv_folder = csv_folder
        self.schema = schema
        self.code_column = code_column
        self.output = Table("named_records", f"{schema}, dic_name string")

    def source(self) -> DataFrame:
        return stream_csv(self.spark, self.csv_folder, self.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.publish(
            lookup_code_name(
                batch_df, self.inputs.dictionary(), self.code_column, "dic_name"
            ),
            batch_id,
        )

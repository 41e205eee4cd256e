"""Approximate heavy hitters over an unbounded stream of search phrases, using bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_lower
from tallyhouse.plans.logs.page_readers import PageViewReader
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.logs import is_search

# Midpoint of the tolerance range: phrases at or above 0.5% must be reported, and those below 0.4% must not be.
MIN_REPORTED_SHARE = 0.0045

_NUM_SHARDS = 64
_COUNTERS_PER_SHARD = 6_000
_CANDIDATES_PER_SHARD = 250


class FrequentPhrases(PageViewReader):
    """Tracks phrases that account for roughly 0.5% or more of all searches.

    The state is a fixed number of frequent-item sketches, one per hash shard of the phrases. A sketch
    overestimates a count by less than 0.05% of its shard's searches.
    """

    name = "frequent_search_phrases"
    output = Table(
        "dws_search_frequent_phrase", "phrase string, search_ct bigint, total_ct bigint"
    )
    output_mode = "complete"

    def holds_rows(self) -> bool:
        return True

    def source(self) -> DataFrame:
        searches = self.page_views(having=("keyword",)).where(is_search())
        phrases = searches.select(F.trim(ascii_lower("item")).alias("phrase")).where(
            F.col("phrase") != ""
        )
        return phrases.groupBy(
            F.pmod(F.xxhash64("phrase"), F.lit(_NUM_SHARDS)).alias("shard")
        ).agg(
            F.count("*").alias("search_ct"),
            F.expr(
                f"approx_top_k(phrase, {_CANDIDATES_PER_SHARD}, {_COUNTERS_PER_SHARD})"
            ).alias("candidates"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        total_searches = batch_df.agg(F.sum("search_ct")).first()[0]
        candidates = batch_df.select(
            F.inline("candidates").alias("phrase", "search_ct"),
            F.lit(total_searches).alias("total_ct"),
        )
        frequent_phrases = candidates.where(
            F.col("search_ct") >= MIN_REPORTED_SHARE * total_searches
        )
        self.handover(self.output, published=True).save(frequent_phrases, batch_id)

    def result(self) -> DataFrame:
        return self.handover(self.output, published=True).load()

    def outputs(self) -> dict[str, DataFrame]:
        return {self.output.name: self.result()}


def frequent_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent phrases, trimmed and ASCII-lowercased, with estimated counts and the exact total."""
    return FrequentPhrases.run_once(spark, data_dir).result()

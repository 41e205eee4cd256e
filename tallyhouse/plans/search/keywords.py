"""Keyword extraction and word segmentation for search phrases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.times import second_of
from tallyhouse.operators.enrich import DimensionReader
from tallyhouse.operators.segmentation import (
    learn_lexicon,
    with_keywords,
    with_most_likely_words,
)
from tallyhouse.plans.logs.page_readers import PageViewReader
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.logs import is_search
from tallyhouse.streaming.window_job import WindowJob, summary_table


def build_catalogue_vocabulary(read_dimension: DimensionReader) -> DataFrame:
    """Return distinct trademark and leaf category names as a ``word`` column for segmenting unspaced phrases."""
    trademarks = read_dimension("dim_base_trademark").select(
        F.col("tm_name").alias("word")
    )
    return (
        trademarks.union(read_dimension("dim_base_category3").select("name"))
        .dropna()
        .distinct()
    )


class KeywordWindows(WindowJob, PageViewReader):
    """Counts the searches that contain each keyword."""

    name = "keyword_window"
    output = summary_table(
        "dws_traffic_keyword_page_view_window", ("keyword",), counts=("keyword_count",)
    )
    partials = {"searches": F.sum}
    rereads_rows = True

    def events(self) -> DataFrame:
        searches = self.page_views(having=("keyword",)).where(is_search())
        search_events = searches.select(
            second_of("ts").alias("second"), F.col("item").alias("phrase")
        )
        return search_events.withColumn("searches", F.lit(1))

    def summarise(self, events: DataFrame, batch_id: int) -> DataFrame:
        keywords = with_keywords(
            events, build_catalogue_vocabulary(self.warehouse.dimension)
        )
        return keywords.groupBy("window_start", "keyword").agg(
            F.sum("searches").alias("keyword_count")
        )


def keyword_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search counts per keyword and five-second window."""
    return KeywordWindows.run_once(spark, data_dir).result()


def keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keywords of each search, flagging those found in the catalogue vocabulary."""
    inputs = Inputs(spark, data_dir)
    vocabulary = build_catalogue_vocabulary(inputs.stored)
    keywords = with_keywords(
        materialize(inputs.searches().select("msg_id", "phrase")), vocabulary
    )
    joined = keywords.join(vocabulary, F.col("keyword") == F.col("word"), "left")
    return joined.select(
        "msg_id", "keyword", F.col("word").isNotNull().alias("in_dictionary")
    )


def search_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a weighted lexicon of Chinese (Han script) words using only the search phrases."""
    return learn_lexicon(Inputs(spark, data_dir).searches())


def keyword_smart_segments(
    spark: SparkSession, data_dir: str, lexicon: DataFrame | None = None
) -> DataFrame:
    """Segment each search phrase into words, resolving ambiguous boundaries by word probability.

    Pass ``lexicon`` (``word``, ``weight``) to use a general-purpose word list; by default, one is learned from
    the searches themselves.
    """
    searches = materialize(
        Inputs(spark, data_dir).searches().select("msg_id", "phrase")
    )
    if lexicon is None:
        lexicon = materialize(learn_lexicon(searches))
    return with_most_likely_words(searches, lexicon).select(
        "msg_id", "run_pos", "word_pos", "word"
    )

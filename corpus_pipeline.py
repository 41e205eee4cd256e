"""From raw documents to packed training sequences, in five stages.

Each stage takes the output of the previous one, and all but the last preserve the input columns, including any
extra ones. Null and duplicate ids are allowed, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import build_session
from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import (
    fit_language_model,
    held_out,
    filter_by_language_score,
)
from tallyhouse.llm.mixing import sample_to_targets, with_topic, word_count
from tallyhouse.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tallyhouse.llm.rows import unique_column_name, stage_to_storage

# Low enough to keep bilingual documents.
MIN_LANGUAGE_SCORE = 0.4


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or no dominant language, and set ``lang`` on the rest.

    If there are no labeled documents to train on, the input is returned unchanged.
    """
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return (
        filter_by_language_score(docs, model, MIN_LANGUAGE_SCORE)
        if model.languages
        else docs
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest, then the first. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents without words never match."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, balancing source, language and topic. Null is its own category."""
    topic_col = unique_column_name(docs, "topic")
    targets = {
        "source": queries.SOURCE_TARGET,
        "lang": queries.LANGUAGE_TARGET,
        topic_col: queries.TOPIC_TARGET,
    }
    sampled = sample_to_targets(
        with_topic(docs, topic_col),
        targets,
        word_count(F.col("text")),
        queries.MIXED_TOKEN_SHARE,
    )
    return sampled.drop(topic_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a sequence. Null text counts as empty."""
    pieces = tokenize_into_pieces(
        docs, queries.tokenizer_file(), queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--inputs", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output",
        required=True,
        help="a folder that does not exist yet; gets a row per sequence",
    )
    options = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), options.inputs)
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator with production settings on a full table from a Parquet directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import create_temp_folder
from tallyhouse.llm.de_bruijn import remove_repeated_passages
from tallyhouse.llm.exact_dedup import exact_duplicate_groups, remove_white_space
from tallyhouse.llm.jaccard_join import near_duplicate_groups
from tallyhouse.llm.language_id import fit_language_model, held_out, identify_languages
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import TemperedTarget, mix_to_targets, with_topic, word_count
from tallyhouse.llm.packing import pack_pieces, tokenize_into_pieces
from tallyhouse.llm.pivot_search import PivotTable, quantize
from tallyhouse.llm.previous_factors import remove_repeated_bytes
from tallyhouse.llm.rows import (
    deterministic_uniform,
    select_id_and_text,
    row_key,
    stage_to_storage,
)
from tallyhouse.llm.token_files import read_token_files, write_token_files

END_ID = 2
SEQUENCE_TOKENS = 1024

# Sample half of the tokens. Sources are rebalanced most strongly, topics least.
MIXED_TOKEN_SHARE = 0.5
SOURCE_TARGET = TemperedTarget(0.5)
LANGUAGE_TARGET = TemperedTarget(0.7)
TOPIC_TARGET = TemperedTarget(0.9)


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantized to steps of 1/256."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return PivotTable.build(vectors).top_k(
        vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    docs = select_id_and_text(read_table(spark, sf_dir, "documents"))
    digest = F.sha2(remove_white_space(F.col("text")), 256)
    digests = docs.select(
        row_key().alias("row_key"), digest.alias("text_sha256")
    ).distinct()
    return exact_duplicate_groups(docs).join(digests, "row_key").drop("row_key")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained without the 20% holdout set."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", held_out(F.col("doc_id"))
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, sf_dir, "documents"),
        tokenizer_file(),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and outcome for a source, language and topic mixture."""
    docs = with_topic(read_table(spark, sf_dir, "documents"))
    targets = {"source": SOURCE_TARGET, "lang": LANGUAGE_TARGET, "topic": TOPIC_TARGET}
    token_count = (
        F.coalesce(word_count(F.col("text")), F.lit(0)).cast("long").alias("n_tokens")
    )
    # The result does not need the text column, so stage the metadata and scan the text only once.
    metadata = stage_to_storage(
        docs.select(
            "doc_id", *targets, token_count, deterministic_uniform(0).alias("lot")
        )
    )
    return mix_to_targets(
        metadata, targets, F.col("n_tokens"), MIXED_TOKEN_SHARE, F.col("lot")
    ).drop("lot")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    path = create_temp_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, sf_dir, "documents"), path, tokenizer_file(), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document, and return per-document counts and checksums."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window_words=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and return per-document counts and checksums."""
    cleaned = remove_repeated_bytes(read_table(spark, sf_dir, "documents"), width=100)
    span_count = F.size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )

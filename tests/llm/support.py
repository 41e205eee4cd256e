"""Small synthetic corpora and helpers for the tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """part node row_key text_hash serial length content digest kept keep_id group_size count place
    verdict cell chance lowered tokens piece start ids rank salt n_words removed component_id""".split()


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r"),
    (903, "Größe 大小 🙂  \x00 end"),
    (904, make_text(904, 70)),
    (904, make_text(904, 70)),
    (905, make_text(905, 60)),
    (905, make_text(906, 60)),
    (None, make_text(905, 60)),
    (-7, make_text(907, 30_000)),
    (2**62, "a " * 400),
]


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))

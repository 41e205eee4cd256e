import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    TemperedTarget,
    mix_to_targets,
    sample_to_targets,
    with_topic,
    word_count,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
)

SCHEMA = "doc_id long, text string, source string, lang string, topic string, size long"


def make_skewed_corpus() -> list[tuple]:
    """Build a corpus dominated by one source, with a language distribution that depends on the source."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "fr"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                rng.choice("aab"),
                rng.randrange(50 if lang == "en" else 90),
            )
        )
    return rows


def shares(rows: list, group_col: str, weight_col: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += row["size"] * row[weight_col]
    return {value: total / totals.total() for value, total in totals.items()}


def test_probabilities_and_sample_match_all_target_marginals(spark):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.7, "fr": 0.3},
    }
    docs_df = documents(spark, make_skewed_corpus(), SCHEMA)
    rows = mix_to_targets(
        docs_df, targets | {"topic": TemperedTarget(0)}, F.col("size"), 0.2
    ).collect()
    for column, target in (targets | {"topic": {"a": 0.5, "b": 0.5}}).items():
        assert shares(rows, column, "probability") == pytest.approx(target, abs=1e-3)
        assert shares(rows, column, "sampled") == pytest.approx(target, abs=0.03)
    assert sum(row["size"] * row.probability for row in rows) == pytest.approx(
        0.2 * sum(row["size"] for row in rows)
    )
    sampled_df = sample_to_targets(
        docs_df.repartition(3),
        targets | {"topic": TemperedTarget(0)},
        F.col("size"),
        0.2,
    )
    assert sampled_df.columns == docs_df.columns
    assert to_multiset(sampled_df, "doc_id") == Counter(
        (row.doc_id,) for row in rows if row.sampled
    )


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed(spark):
    sizes = {"rare": 10, "web": 600, "books": 300, "unwanted": 90}
    docs_df = documents(
        spark,
        [(0, "", source, "en", "a", size) for source, size in sizes.items()],
        SCHEMA,
    )
    mixed_df = mix_to_targets(
        docs_df,
        {"source": {"rare": 1, "web": 1, "books": 1, "absent": 5}},
        F.col("size"),
        0.31,
    )
    expected = {"rare": 1.0, "web": 0.25, "books": 0.5, "unwanted": 0.0}
    assert dict(mixed_df.select("source", "probability").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []])
def test_assigns_sampling_probability_to_edge_case_rows(spark, rows):
    docs_df = with_topic(documents(spark, rows)).withColumn("probability", F.lit("old"))
    actual = mix_to_targets(
        docs_df, {"topic": TemperedTarget(0.5)}, word_count(F.col("text")), 0.5
    ).collect()
    assert [row.probability for row in actual] == pytest.approx(
        [0.5 if len(rows) > 3 else 0.0] * len(rows)
    )
    assert all(
        row[name] == "extra" for row in actual for name in CONFLICTING_COLUMN_NAMES
    )
    assert len({row.sampled for row in actual if row.doc_id == 904}) <= 1


def test_assigns_first_topic_with_matching_keyword(spark):
    docs_df = documents(
        spark, [(1, "Goal and VOTE"), (2, "a vote"), (3, "nothing"), (4, None)]
    )
    tagged_df = with_topic(
        docs_df, keywords={"sport": ["goal"], "politics": ["vote", "law"]}
    )
    assert [row.topic for row in tagged_df.collect()] == [
        "sport",
        "politics",
        "general",
        "general",
    ]

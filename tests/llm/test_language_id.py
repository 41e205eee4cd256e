import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.crf import forward_backward
from tallyhouse.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tallyhouse.llm.queries import document_languages, read_table
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents

SCHEMA = "doc_id long, text string, lang string"
# Syllables of three synthetic languages. "ta" is a word in all of them.
SYLLABLES = {
    "ka": "ka ki ku mo no ta",
    "zr": "zr sch ön üt brz ta",
    "el": "λα μι σο πε ρω ta",
}


def make_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_language_text(lang, 80, seed), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 20, 1)
    ]
    edge_cases = [
        (None, None, "ka"),
        (70, "", "zr"),
        (71, "1 2 3", "digits"),
        (72, "kaki", None),
        rows[0],
    ]
    return fit_language_model(documents(spark, rows + edge_cases, SCHEMA))


@pytest.mark.parametrize("length", [1, 4, 6])
def test_forward_backward_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    boundary = [[0, 0, 1]]
    emissions = np.column_stack([rng.random((length, 2)), np.zeros(length)])
    transitions = rng.random((3, 3)).astype(np.float32)
    expected = np.zeros((length, 3))
    for labels in product(range(2), repeat=length):
        transition_weights = [
            transitions[label_pair] for label_pair in pairwise((2, *labels, 2))
        ]
        expected[range(length), labels] += emissions[
            range(length), labels
        ].prod() * np.prod(transition_weights)
    forward, backward = forward_backward(
        np.vstack([boundary, *[emissions, boundary] * 9]).astype(np.float32),
        transitions,
    )
    actual = (forward * backward)[1:].reshape(9, length + 1, 3)[:, :-1]
    assert np.allclose(
        actual / actual.sum(axis=2, keepdims=True),
        expected / expected[0].sum(),
        atol=1e-5,
    )


def test_detects_language_switches_and_resolves_ambiguous_words_from_context(
    spark, model
):
    text = f"{make_language_text('ka', 20)} ta ta kaki kumo, Zrön schüt ta ta brzön zrzr! Λαμι {make_language_text('el', 9)}"
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    assert list(map(tuple, prediction.segments)) == [
        ("ka", 0, 24),
        ("zr", 24, 6),
        ("el", 30, 10),
    ]
    assert prediction.lang_pred == "ka" and prediction.score == pytest.approx(
        0.6, abs=0.03
    )


def test_language_id_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        " 12 ?!",
        "🙂 ×",
        make_language_text("zr", 60_000),
        "λα" * 50_000,
        "kaki",
        "kaki",
    ]
    docs_df = documents(
        spark, [(None, text, "wrong") for text in texts], SCHEMA
    ).withColumn("score", F.lit("old"))
    predictions = identify_languages(docs_df, model).collect()
    assert model.languages == ("el", "ka", "zr")
    assert [row.lang_pred for row in predictions] == ["und"] * 4 + [
        "zr",
        "el",
        "ka",
        "ka",
    ]
    assert [round(row.score) for row in predictions] == [0] * 4 + [1] * 4
    assert {row[name] for row in predictions for name in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }
    filtered_df = filter_by_language_score(docs_df, model, 0.5)
    assert filtered_df.columns == docs_df.columns and [
        row.lang for row in filtered_df.collect()
    ] == ["zr", "el", "ka", "ka"]


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(1, "kaki", None)], ["und"]), ([(1, "kaki", "ka")], ["ka"])],
)
def test_handles_corpora_with_zero_or_one_language(spark, rows, expected):
    docs_df = documents(spark, rows, SCHEMA)
    assert [
        row.lang_pred
        for row in identify_languages(docs_df, fit_language_model(docs_df)).collect()
    ] == expected


def test_held_out_accuracy(spark, large_dir):
    predictions_df = document_languages(spark, large_dir).join(
        read_table(spark, large_dir, "documents"), "doc_id"
    )
    accuracy = (
        predictions_df.where("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
    )
    assert accuracy > 0.97

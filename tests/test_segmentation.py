import math
import random
import re

import pytest

from tallyhouse.operators.segmentation import (
    learn_lexicon,
    with_keywords,
    with_most_likely_words,
)
from tallyhouse.plans.search.keywords import keyword_smart_segments, search_lexicon
from tests.support.compare import assert_rows_equal, query_reference_rows

DICTIONARY = ["华为", "手机", "手机壳", "壳子", "机", "华为P", "Case", "", None]


def create_indexed_df(spark, values, column_name: str):
    return spark.createDataFrame(
        list(enumerate(values)), f"number int, {column_name} string"
    )


def collect_token_sequences(tokens_df) -> dict:
    sequences = {}
    for key, *_, token in sorted(tokens_df.collect()):
        sequences.setdefault(key, []).append(token)
    return sequences


def compute_expected_keywords(phrase: str) -> set[str]:
    keywords = {word.lower() for word in re.findall("[A-Za-z0-9]+", phrase)}
    for remaining in re.findall("[一-鿿]+", phrase):
        while remaining:
            word = max(
                (word for word in DICTIONARY if word and remaining.startswith(word)),
                key=len,
                default=remaining[0],
            )
            keywords.add(word)
            remaining = remaining.removeprefix(word)
    return keywords


def test_keywords_use_forward_maximum_matching(spark):
    rng = random.Random(0)
    phrases = ["华为手机壳子 256G 华为P", "", "😀 ＡＢé", "K", "手机壳" * 3000 + "子尾"]
    phrases += [
        "".join(rng.choices("华为手机壳子aZ1 ，", k=rng.randrange(40)))
        for _ in range(100)
    ]
    keywords_df = with_keywords(
        create_indexed_df(spark, [*phrases, None], "phrase"),
        create_indexed_df(spark, DICTIONARY, "word"),
    )
    assert_rows_equal(
        keywords_df,
        [
            (index, word)
            for index, phrase in enumerate(phrases)
            for word in compute_expected_keywords(phrase)
        ],
    )


def test_most_likely_segmentation_avoids_greedy_matching_errors(spark):
    lexicon_df = spark.createDataFrame(
        [("研究", 50), ("研究生", 10), ("生命", 40), ("起源", 20)], ["word", "weight"]
    )
    tokens_df = with_most_likely_words(
        create_indexed_df(spark, ["研究生命起源 DNA的", "研究生"], "phrase"), lexicon_df
    )
    assert collect_token_sequences(tokens_df) == {
        0: ["研究", "生命", "起源", "dna", "的"],
        1: ["研究生"],
    }


def test_learn_lexicon_extracts_words_but_not_compounds_from_unspaced_phrases(spark):
    brands = ["云青坊", "岩霜", "雪麻舍"]
    products = ["手机", "电饭锅", "毛毯"]
    phrases = [
        f"{brand}{product}{size}"
        for brand in brands
        for product in products
        for size in ("", " XL")
    ]
    assert {
        row.word
        for row in learn_lexicon(create_indexed_df(spark, phrases, "phrase")).collect()
    } == {*brands, *products}


def test_learn_lexicon_extracts_words_of_any_length(spark):
    brands = ["阿尔卑斯山泉水", "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑"]
    products = ["手机", "毛毯"]
    phrases = [
        f"{brand}{product}{size}"
        for brand in brands
        for product in products
        for size in ("", " XL")
    ]
    lexicon_df = learn_lexicon(
        create_indexed_df(spark, [*phrases, "手机" * 2000], "phrase")
    )
    assert {row.word for row in lexicon_df.collect()} == {*brands, *products}


def test_most_likely_segmentation_is_optimal_and_uses_no_python_udf(spark, capsys):
    rng = random.Random(1)
    weights = {
        "".join(rng.choices("山水火", k=rng.randint(1, 4))): rng.randint(1, 99)
        for _ in range(25)
    }
    phrases = [
        "".join(rng.choices("山水火木", k=rng.randint(2, 11))) for _ in range(80)
    ]

    def word_prob(word: str) -> float:
        return weights.get(word, 0.5 * (len(word) == 1)) / (1 + sum(weights.values()))

    def max_likelihood(text: str) -> float:
        likelihoods = (
            word_prob(text[:end]) * max_likelihood(text[end:])
            for end in range(1, len(text) + 1)
            if word_prob(text[:end])
        )
        return max(likelihoods, default=1)

    lexicon_df = spark.createDataFrame(list(weights.items()), ["word", "weight"])
    tokens_df = with_most_likely_words(
        create_indexed_df(spark, phrases, "phrase"), lexicon_df
    )
    segmentations = list(collect_token_sequences(tokens_df).values())
    assert ["".join(tokens) for tokens in segmentations] == phrases
    assert [
        math.prod(map(word_prob, tokens)) for tokens in segmentations
    ] == pytest.approx(list(map(max_likelihood, phrases)), abs=0, rel=1e-9)
    tokens_df.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_empty_lexicon_falls_back_to_single_chinese_characters(spark):
    phrases_df = create_indexed_df(spark, ["手机 x1"], "phrase")
    assert collect_token_sequences(
        with_most_likely_words(phrases_df, learn_lexicon(phrases_df))
    ) == {0: ["手", "机", "x1"]}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_concatenate_to_normalized_phrase(spark, request, data):
    data_dir = request.getfixturevalue(data)
    phrases = {
        key: re.sub("[^a-z0-9一-鿿]", "", text)
        for key, text in query_reference_rows(data_dir, "searches", "msg_id, lowered")
    }
    reconstructed = {
        key: "".join(tokens)
        for key, tokens in collect_token_sequences(
            keyword_smart_segments(spark, data_dir)
        ).items()
    }
    assert reconstructed == {key: text for key, text in phrases.items() if text}


def test_learned_lexicon_recovers_catalog_names_without_reading_catalog(
    spark, sample_dir
):
    learned_words = {row.word for row in search_lexicon(spark, sample_dir).collect()}
    catalog_names = query_reference_rows(
        sample_dir,
        "keyword_tokens",
        "keyword",
        "where in_dictionary and keyword > 'zzz'",
    )
    assert sum(name in learned_words for (name,) in catalog_names) >= 0.85 * len(
        catalog_names
    )

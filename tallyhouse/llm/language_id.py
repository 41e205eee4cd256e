"""Language identification for texts that may switch language, by labelling every word with a CRF."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_struct_lists, run_offsets
from tallyhouse.llm.crf import LanguageModel, lower_case_words, train
from tallyhouse.llm.rows import (
    deterministic_uniform,
    broadcast_to_workers,
    unique_column_name,
)
from tallyhouse.llm.texts import split_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "segments": "array<struct<lang:string,first_word:long,n_words:long>>",
}


def held_out(doc_id: Column) -> Column:
    """Sets one document in five aside for evaluation, by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 500, bytes_per_language: int = 1 << 20
) -> LanguageModel:
    """Learn the languages in ``lang`` from a bounded, repeatable sample of whole texts.

    Each language gives at most ``docs_per_language`` distinct texts, and no further one once ``bytes_per_language``
    are reached. Rows without a label or a letter teach nothing; with no other rows the model knows no language.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), "text"
    )
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Thinning at the scan leaves about twice the sample, so a dominant language never reaches one task whole.
    rates = (
        F.when(F.col("lang") == lang, 2 * docs_per_language / count)
        for lang, count in counts
    )
    drawn = labelled.where(
        (deterministic_uniform("training") < F.coalesce(*rates, F.lit(0.0)))
        & F.col("text").rlike(r"\p{L}")
    )
    in_turn = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    size = F.octet_length("text")
    bytes_before = F.sum(size).over(in_turn) - size
    wanted = (F.row_number().over(in_turn) <= docs_per_language) & (
        bytes_before < bytes_per_language
    )
    sample = (
        drawn.select("lang", "text")
        .distinct()
        .withColumn("wanted", wanted)
        .where("wanted")
    )
    return train(
        dict(
            sample.groupBy("lang")
            .agg(F.array_join(F.array_sort(F.collect_list("text")), " "))
            .collect()
        )
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    words = lower_case_words(
        texts.take(
            pa.array(np.arange(len(texts)), mask=~has_letter | (not model.languages))
        )
    )
    word_counts = np.diff(words.offsets)
    marginals = model.marginals(words) if len(words) else np.zeros((0, 1))
    rows = np.repeat(np.arange(len(texts)), word_counts)
    expected = np.stack(
        [np.bincount(rows, column, len(texts)) for column in marginals.T]
    )
    names = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    cuts = run_offsets(rows * len(names) + labels)
    firsts = cuts[:-1]
    segments = to_struct_lists(
        np.searchsorted(firsts, words.offsets),
        lang=names.take(labels[firsts]),
        first_word=firsts - words.offsets[rows[firsts]],
        n_words=np.diff(cuts),
    )
    best = names.take(
        np.where(word_counts > 0, expected.argmax(axis=0), len(model.languages))
    )
    scores = np.minimum(expected.max(axis=0) / np.maximum(word_counts, 1), 1.0)
    return pa.StructArray.from_arrays(
        [best, scores, segments], list(_PREDICTION_FIELDS)
    )


def _with_prediction(docs: DataFrame, model: LanguageModel) -> tuple[DataFrame, Column]:
    # The model's size is bounded by its hashed features, its training sample and MAX_LANGUAGES.
    shared = broadcast_to_workers(docs.sparkSession, model)

    def judge(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(shared.value, texts[some])
                for some in split_text_batches(texts)
            ]
        )

    schema = ", ".join(f"{name} {kind}" for name, kind in _PREDICTION_FIELDS.items())
    # Declared non-deterministic only so that a filter on the verdict does not run the model a second time.
    judged = F.arrow_udf(judge, schema).asNondeterministic()
    name = unique_column_name(docs, "verdict")
    return docs.withColumn(name, judged(F.col("text").cast("string"))), F.col(name)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every word of every ``text``, and name each document's main language. Nothing else is looked at.

    Adds ``lang_pred``, ``score`` (the expected share of words in that language) and ``segments`` (the runs of words
    with one most probable language). Columns of these names are replaced, and all others kept.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows no language.
    Ties go to the first language by name. Each row is judged alone, and an empty table gives no rows.
    """
    judged, verdict = _with_prediction(docs, model)
    return judged.withColumns(
        {name: verdict[name] for name in _PREDICTION_FIELDS}
    ).drop(verdict)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """The documents whose main language is determined and scores ``min_score`` or more, with ``lang`` set to it."""
    judged, verdict = _with_prediction(docs, model)
    accepted = judged.where(
        (verdict["lang_pred"] != UNDETERMINED) & (verdict["score"] >= min_score)
    )
    return accepted.withColumn("lang", verdict["lang_pred"]).drop(verdict)

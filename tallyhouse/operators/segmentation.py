"""Word segmentation for search phrases, using only built-in Spark functions.

Latin words are runs of a-z and 0-9, with A-Z lower-cased. Han text has no spaces, so its runs are segmented with
a lexicon. All other characters are delimiters. The lexicon is matched with a join, so it can be of any size.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.folders import materialize
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.joins import join_aggregate, union_all

_LATIN_WORD = "[a-z0-9]+"
_HAN = r"[一-鿿]"
_MAX_UNHASHED_KEY_LENGTH = 20
_INITIAL_WORD_LENGTHS = range(2, 9)


def _extract_runs(phrase_col: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(phrase_col), F.lit(f"{_LATIN_WORD}|{_HAN}+"), 0
    )


def _is_han_sequence(text_col: str) -> Column:
    return F.col(text_col).rlike(rf"\A{_HAN}{{2,}}\z")


def _run_key() -> Column:
    """Build the join key for ``run``. Long runs are hashed because the key is copied to every substring row."""
    return F.when(F.length("run") <= _MAX_UNHASHED_KEY_LENGTH, F.col("run")).otherwise(
        F.sha2("run", 256)
    )


def _with_all_starts(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {"run_key": _run_key(), "starts": F.sequence(F.lit(0), F.length("run") - 1)}
    )


def _explode_substrings(runs: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Explode each run into substrings (``word``) of the given lengths at its zero-based ``starts`` offsets."""
    starts = runs.withColumn("characters", F.split("run", "")).withColumn(
        "start", F.explode("starts")
    )
    spans = starts.withColumn(
        "length", F.explode(F.lit(list(lengths)).cast("array<int>"))
    )
    valid_spans = spans.where(F.col("start") + F.col("length") <= F.size("characters"))
    return valid_spans.withColumn(
        "word",
        F.array_join(F.slice("characters", F.col("start") + 1, F.col("length")), ""),
    )


def _find_lexicon_matches(
    runs: DataFrame, lexicon: DataFrame, lengths: list[int]
) -> DataFrame:
    """Collect all lexicon ``matches`` per ``run_key``, sorted by start offset and then longest first."""
    distinct_runs = _with_all_starts(
        runs.select("run").where(F.col("run").rlike(f"{_HAN}{{2}}")).distinct()
    )
    matched_df = (
        _explode_substrings(distinct_runs, lengths)
        .select("run_key", "start", "length", "word")
        .join(lexicon, "word")
    )
    match = F.struct(
        "start", (-F.col("length")).alias("shortness"), "length", *lexicon.columns
    )
    return matched_df.groupBy("run_key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )


# Split ``run`` into words: greedily take non-overlapping ``matches`` and emit the rest as single characters.
_SPLIT_AT_MATCHES_SQL = """
    aggregate(
        coalesce(matches, array()),
        named_struct('done', 0, 'words', cast(array() as array<string>)),
        (cut, match) -> if(match.start < cut.done, cut, named_struct(
            'done', match.start + match.length,
            'words', concat(cut.words, split(substr(run, cut.done + 1, match.start - cut.done), ''), array(match.word))
        )),
        cut -> filter(concat(cut.words, split(substr(run, cut.done + 1), '')), word -> word not in ('', ' '))
    )"""


def _select_max_gain_matches(matches: Column, max_word_length: int) -> Column:
    """Select the non-overlapping matches with the largest total ``gain``, by right-to-left dynamic programming.

    The state holds the best path from each of the nearest start offsets, as far ahead as ``max_word_length`` requires.
    """

    def build_state(start: Column, gain: Column, selected_matches: Column) -> Column:
        return F.array(
            F.struct(
                start.alias("start"),
                gain.alias("gain"),
                selected_matches.alias("taken"),
            )
        )

    def update_state(state: Column, match: Column) -> Column:
        best_suffix = F.filter(
            state, lambda path: path["start"] >= match["start"] + match["length"]
        )[0]
        gain = match["gain"] + best_suffix["gain"]
        candidate = build_state(
            match["start"], gain, F.concat(F.array(match), best_suffix["taken"])
        )
        later_paths = F.slice(
            F.filter(state, lambda path: path["start"] > match["start"]),
            1,
            max_word_length,
        )
        return F.when(
            gain > state[0]["gain"], F.concat(candidate, later_paths)
        ).otherwise(state)

    initial_state = build_state(F.lit(2**31 - 1), F.lit(0.0), F.slice(matches, 1, 0))
    return F.aggregate(
        F.reverse(matches), initial_state, update_state, lambda state: state[0]["taken"]
    )


def with_keywords(
    df: DataFrame, dictionary: DataFrame, phrase_col: str = "phrase"
) -> DataFrame:
    """Explode each phrase into one row per distinct ``keyword``. ``df`` is scanned twice.

    Han text is segmented by forward maximum matching on the dictionary's ``word``, falling back to single characters.
    """
    words = dictionary.select("word").where(_is_han_sequence("word"))
    lengths = words.agg(F.collect_set(F.length("word"))).first()[0]
    latin_words = F.regexp_extract_all(ascii_lower(phrase_col), F.lit(_LATIN_WORD), 0)
    # Words never contain spaces, so all Han runs of a phrase can be segmented as one space-separated string.
    runs = df.withColumn(
        "run", F.array_join(F.regexp_extract_all(phrase_col, F.lit(f"{_HAN}+"), 0), " ")
    )
    matched_df = join_aggregate(
        runs.withColumn("run_key", _run_key()),
        _find_lexicon_matches(runs, words, lengths),
        "run_key",
    )
    keywords = F.array_union(latin_words, F.expr(_SPLIT_AT_MATCHES_SQL))
    return matched_df.withColumn("keyword", F.explode(keywords)).drop(
        phrase_col, "run", "run_key", "matches"
    )


def _compute_accessor_variety(runs: DataFrame, lengths: range) -> DataFrame:
    """Count the distinct characters plus run boundaries ``left`` and ``right`` of each ``word`` of the given lengths."""
    neighbours = F.array(
        F.get("characters", F.col("start") - 1),
        F.get("characters", F.col("start") + F.col("length")),
    )
    contexts = (
        _explode_substrings(runs, lengths)
        .select("word", "uses", F.posexplode(neighbours).alias("side", "neighbour"))
        .groupBy("word", "side", "neighbour")
        .agg(
            F.when(F.col("neighbour").isNull(), F.sum("uses"))
            .otherwise(1)
            .alias("variety")
        )
    )
    left_variety, right_variety = (
        F.sum(F.when(F.col("side") == side, F.col("variety"))) for side in (0, 1)
    )
    return contexts.groupBy("word").agg(
        left_variety.alias("left"), right_variety.alias("right")
    )


def _filter_starts_by_prefix(
    runs: DataFrame, prefixes: DataFrame, length: int
) -> DataFrame:
    """Keep only the ``starts`` where one of the prefixes of this length begins, dropping runs that have none."""
    matched_df = (
        _explode_substrings(runs, [length])
        .select("run_key", "start", "word")
        .join(prefixes, "word", "left_semi")
    )
    return runs.drop("starts").join(
        matched_df.groupBy("run_key").agg(F.collect_list("start").alias("starts")),
        "run_key",
    )


def learn_lexicon(phrases: DataFrame, min_contexts: int = 2) -> DataFrame:
    """Learn a lexicon (``word``, ``weight``) of Han words of any length from the ``phrase`` column.

    A word needs at least ``min_contexts`` distinct characters or run boundaries on each side, and the smaller of
    the two counts is its weight (accessor variety; Feng et al., 2004). Compounds, which split into words of at
    least their own weight, are excluded.

    The maximum length doubles in each iteration. Only prefixes that have enough left variety and are not
    repetitive get extended, so the search ends after a few iterations.
    """
    runs = (
        phrases.select("phrase")
        .distinct()
        .select(F.explode(_extract_runs("phrase")).alias("run"))
    )
    runs = _with_all_starts(
        runs.where(_is_han_sequence("run"))
        .groupBy("run")
        .agg(F.count("*").alias("uses"))
    )
    runs = materialize(runs)
    lengths = _INITIAL_WORD_LENGTHS
    variety_dfs = []
    while not variety_dfs or not runs.isEmpty():
        variety_dfs.append(
            materialize(
                _compute_accessor_variety(runs, lengths).where(
                    F.col("left") >= min_contexts
                )
            )
        )
        max_length = lengths[-1]
        is_repetitive = F.substr("word", F.lit(2)).contains(
            F.left("word", F.lit(max_length // 2))
        )
        prefixes = variety_dfs[-1].where(
            (F.length("word") == max_length) & ~is_repetitive
        )
        runs = materialize(
            _filter_starts_by_prefix(
                runs.where(F.length("run") > max_length), prefixes, max_length
            )
        )
        lengths = range(max_length + 1, 2 * max_length + 1)
    candidates = union_all(variety_dfs).select(
        "word", F.least("left", "right").alias("weight")
    )
    candidates = candidates.where(F.col("weight") >= min_contexts)
    return candidates.join(_find_compounds(candidates), "word", "left_anti")


def _find_compounds(words: DataFrame) -> DataFrame:
    """Return the words that can be split into shorter words of at least their own weight."""
    lengths = words.agg(F.collect_set(F.length("word"))).first()[0]
    candidates = words.toDF("run", "own_weight").withColumn("run_key", _run_key())

    def extend_reachable_offsets(offsets: Column, match: Column) -> Column:
        is_valid_subword = (match["weight"] >= F.col("own_weight")) & (
            match["length"] < F.length("run")
        )
        can_extend = is_valid_subword & F.array_contains(offsets, match["start"])
        return F.when(
            can_extend,
            F.array_union(offsets, F.array(match["start"] + match["length"])),
        ).otherwise(offsets)

    is_compound = F.array_contains(
        F.aggregate("matches", F.lit([0]), extend_reachable_offsets), F.length("run")
    )
    return (
        candidates.join(_find_lexicon_matches(candidates, words, lengths), "run_key")
        .where(is_compound)
        .select(F.col("run").alias("word"))
    )


def with_most_likely_words(
    df: DataFrame, lexicon: DataFrame, phrase_col: str = "phrase"
) -> DataFrame:
    """Explode each phrase into one row per ``word``, with 1-based positions ``run_pos`` and ``word_pos``.

    Each Han run gets the segmentation whose words have the highest joint probability under the lexicon's
    weights. This resolves overlaps that greedy matching gets wrong.
    """
    lexicon = lexicon.where(F.col("weight") > 0)
    lexicon_weight, lengths = lexicon.agg(
        F.sum("weight").cast("double"), F.collect_set(F.length("word"))
    ).first()
    # An out-of-vocabulary character has weight 0.5. Gain is the log-likelihood ratio of a word to its characters.
    total_weight = 1.0 + (lexicon_weight or 0.0)
    gain = F.log(F.col("weight") / total_weight) + F.length("word") * math.log(
        2 * total_weight
    )
    runs = df.select(
        "*", F.posexplode(_extract_runs(phrase_col)).alias("run_pos", "run")
    ).drop(phrase_col)
    matches = _find_lexicon_matches(
        runs, lexicon.select("word", gain.alias("gain")), lengths
    )
    best_matches = matches.withColumn(
        "matches", _select_max_gain_matches(F.col("matches"), max(lengths, default=1))
    )
    tokens = F.when(_is_han_sequence("run"), F.expr(_SPLIT_AT_MATCHES_SQL)).otherwise(
        F.array("run")
    )
    words = join_aggregate(
        runs.withColumn("run_key", _run_key()), best_matches, "run_key"
    )
    words = words.select("*", F.posexplode(tokens).alias("word_pos", "word")).drop(
        "run", "run_key", "matches"
    )
    return words.withColumns(
        {"run_pos": F.col("run_pos") + 1, "word_pos": F.col("word_pos") + 1}
    )

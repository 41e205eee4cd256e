"""Corpus mixing to target weights by iterative proportional fitting, using only built-in Spark functions.

Token counts are aggregated into cells, one per combination of target column values. Raking (Deming and Stephan, 1940)
rescales the cells' sampling probabilities to each column's targets in turn until they converge. Documents are
then sampled with their cell's probability. Sampling is hash-based, so task retries select the same documents.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.rows import (
    deterministic_uniform,
    unique_column_name,
    stage_to_storage,
)

# Lower-case keywords that identify each topic; the first matching topic takes precedence.
TOPIC_KEYWORDS = {
    "software": ("api_key", "password", "github", "#include"),
    "legal": ("license", "copyright"),
    "contact": ("@", "phone"),
    "tables": (" | ",),
}
OTHER_TOPIC = "general"

_CELLS_PER_TASK = 1_000_000
_SWEEPS_PER_PASS = 5


@dataclass(frozen=True)
class TemperedTarget:
    """Weights each value by its token count raised to ``exponent``: 1 keeps the distribution, 0 makes it uniform."""

    exponent: float


Target = Mapping[str | None, float] | TemperedTarget


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, as a proxy for the token count before tokenisation."""
    return F.regexp_count(text, F.lit(r"\S+"))


def with_topic(
    docs: DataFrame,
    output_col: str = "topic",
    keywords: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Set ``output_col`` to the first topic with a keyword in the text, defaulting to ``OTHER_TOPIC``."""
    lowercase_col = unique_column_name(docs, "lowered")
    matches = (
        F.when(
            reduce(
                operator.or_, (F.col(lowercase_col).contains(word) for word in words)
            ),
            topic,
        )
        for topic, words in (TOPIC_KEYWORDS if keywords is None else keywords).items()
    )
    tagged = docs.withColumn(lowercase_col, F.lower("text")).withColumn(
        output_col, F.coalesce(*matches, F.lit(OTHER_TOPIC))
    )
    return tagged.drop(lowercase_col)


def _target_weight(target: Target, value: Column, available: Column) -> Column:
    if isinstance(target, TemperedTarget):
        return F.pow(available, target.exponent)
    weight_cases = (
        F.when(value.eqNullSafe(name), float(weight)) for name, weight in target.items()
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _goal(cells: DataFrame, margin: str, target: Target, budget: float) -> Column:
    """Return the token target for each cell's ``margin`` value, redistributing any shortfall to the other values."""
    values = (
        cells.groupBy(margin)
        .agg(F.sum("tokens").alias("available"))
        .where("available > 0")
    )
    values = values.withColumn(
        "weight", _target_weight(target, F.col(margin), F.col("available"))
    )
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("available") < F.col("weight") * tokens_per_weight
        capped_count, capped_tokens, uncapped_weight = values.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("available"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            available = F.sum("tokens").over(Window.partitionBy(margin))
            return F.least(
                available,
                _target_weight(target, F.col(margin), available) * tokens_per_weight,
            )
        tokens_per_weight = (budget - (capped_tokens or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _scale_to_margins(cells: DataFrame, margins: Sequence[str]) -> DataFrame:
    """Scale the probabilities to each margin in turn, capping them at 1."""
    cells = cells.withColumn("earlier", F.col("probability"))
    for margin in margins:
        expected_tokens = F.sum(F.col("tokens") * F.col("probability")).over(
            Window.partitionBy(margin)
        )
        factor = F.coalesce(F.try_divide(f"{margin}_goal", expected_tokens), F.lit(0.0))
        cells = cells.withColumn(
            "probability", F.least(F.col("probability") * factor, F.lit(1.0))
        )
    return cells


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """Fit each cell's sampling ``probability`` so that sampling ``token_share`` of all ``tokens`` meets the targets.

    Raking converges when no probability's relative change in a sweep exceeds ``tolerance``. If the targets cannot
    all be met, it stops after at most ``max_sweeps``, and the first target takes priority.
    """
    cells = stage_to_storage(cells)
    num_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    # Raking needs no shuffle when the cells fit in a single partition.
    num_partitions = max(math.ceil(num_cells / _CELLS_PER_TASK), 1)
    cells, budget = cells.coalesce(num_partitions), token_share * (total_tokens or 0)
    token_targets = {
        f"{margin}_goal": _goal(cells, margin, target, budget)
        for margin, target in targets.items()
    }
    cells = cells.withColumns(
        {**token_targets, "probability": F.lit(float(token_share))}
    )
    for _ in range(math.ceil(max_sweeps / _SWEEPS_PER_PASS)):
        cells = stage_to_storage(
            reduce(
                _scale_to_margins,
                [list(targets)[::-1]] * _SWEEPS_PER_PASS,
                cells.coalesce(num_partitions),
            )
        )
        if cells.where(
            F.abs(F.col("probability") - F.col("earlier"))
            > tolerance * F.col("earlier")
        ).isEmpty():
            break
    return cells.select(*targets, "tokens", "probability")


def _with_sampling_probability(
    docs: DataFrame, targets: Mapping[str, Target], tokens: Column, token_share: float
) -> tuple[DataFrame, Column]:
    """Add a sampling probability column and return both the DataFrame and that column."""
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one target and a token_share above 0 and at most 1"
        )
    margins = {f"margin_{index}": column for index, column in enumerate(targets)}
    margin_cols = [F.col(column).alias(margin) for margin, column in margins.items()]
    cells = docs.groupBy(*margin_cols).agg(
        F.sum(F.greatest(tokens, F.lit(0))).cast("double").alias("tokens")
    )
    raked = rake(
        cells,
        {margin: targets[column] for margin, column in margins.items()},
        token_share,
    )
    join_key = unique_column_name(docs, "cell")
    probability_col = unique_column_name(docs, "chance")
    probabilities = raked.select(
        F.struct(*margins).alias(join_key), F.col("probability").alias(probability_col)
    )
    return docs.withColumn(join_key, F.struct(*margin_cols)).join(
        probabilities, join_key, "left"
    ).drop(join_key), F.col(probability_col)


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column,
    token_share: float,
    random_values: Column | None = None,
) -> DataFrame:
    """Flag a sample of documents whose ``tokens`` match the target distributions of several columns at once.

    ``targets`` maps each column to relative weights by value (unlisted values get 0) or a :class:`TemperedTarget`.
    About ``token_share`` of all tokens is sampled, without replacement. Values with too few tokens are kept in full.
    Returns all rows with their calibrated ``probability`` and a ``sampled`` flag, overwriting only those columns.
    ``random_values`` supplies a uniform random number per row and defaults to ``deterministic_uniform(0)``.

    Null is treated as a regular value, and null or negative token counts as 0. Values with no tokens are never
    sampled. Rows with the same id and text get the same random number. Empty input returns no rows.
    """
    calibrated, probability = _with_sampling_probability(
        docs, targets, tokens, token_share
    )
    is_sampled = (
        deterministic_uniform(0) if random_values is None else random_values
    ) < probability
    return calibrated.withColumns(
        {"probability": probability, "sampled": is_sampled}
    ).drop(probability)


def sample_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column,
    token_share: float,
    seed: int = 0,
) -> DataFrame:
    """Sample as in :func:`mix_to_targets`, returning only the sampled documents with their original columns."""
    calibrated, probability = _with_sampling_probability(
        docs, targets, tokens, token_share
    )
    return calibrated.where(deterministic_uniform(seed) < probability).drop(probability)

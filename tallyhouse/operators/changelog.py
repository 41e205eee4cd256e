"""Convert row versions into additive changelog records.

Each function expects every row to carry its previous version in the struct column ``previous``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import zero_if_null


def _is_superseded(order: Sequence[str]) -> Column:
    """Check whether a later version was already counted, in which case this one must not affect totals."""
    return F.col("previous").isNotNull() & (
        F.struct(*(f"previous.{name}" for name in order)) > F.struct(*order)
    )


def compute_deltas(
    versions: DataFrame, amount_cols: Iterable[str], order: Sequence[str] = ("msg_id",)
) -> DataFrame:
    """Replace each amount with its delta from the previous version, or zero if the row is superseded."""
    deltas = {
        name: F.when(_is_superseded(order), 0).otherwise(
            F.col(name) - zero_if_null(f"previous.{name}")
        )
        for name in amount_cols
    }
    return versions.withColumns(deltas).drop("previous")


def retract_and_add(
    versions: DataFrame,
    amount_cols: Iterable[str],
    attribute_cols: Iterable[str],
    order: Sequence[str] = ("msg_id",),
) -> DataFrame:
    """Emit each version with ``sign`` 1 and a retraction of its previous version with ``sign`` -1.

    A retraction has the previous attributes and the negated previous amounts. This produces up to twice as many
    rows as :func:`compute_deltas`, but keeps sums correct when an attribute changes.
    """
    signs = F.when(F.col("previous").isNull(), F.lit([1])).otherwise(F.lit([-1, 1]))
    signed_df = versions.where(~_is_superseded(order)).withColumn(
        "sign", F.explode(signs)
    )
    retraction_cols = {
        **{name: F.col(f"previous.{name}") for name in attribute_cols},
        **{name: -F.col(f"previous.{name}") for name in amount_cols},
    }
    output_cols = {
        name: F.when(F.col("sign") < 0, value).otherwise(F.col(name))
        for name, value in retraction_cols.items()
    }
    return signed_df.withColumns(output_cols).drop("previous")

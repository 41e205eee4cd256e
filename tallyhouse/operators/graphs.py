"""Iterative graph algorithms.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.folders import IterationCheckpointer, materialize
from tallyhouse.functions.values import zero_if_null
from tallyhouse.operators.joins import union_all

_PASSES_BY_ID = 4
_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edges ``a`` - ``b``, ignoring self-loops.

    Each iteration merges every node into its lowest neighbour without collecting a node's neighbours in one task.
    The first iterations order nodes by id, which quickly resolves stars and other shallow graphs. Later ones each
    use a new hash (randomised contraction; Bögeholz et al., 2020), so even a chain takes O(log n) iterations.
    """
    merge_mappings = []
    checkpointer = IterationCheckpointer()
    for iteration in count():
        edges = edges.where("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpointer.replace(edges.distinct())
        if edges.isEmpty():
            break
        hashes = {
            endpoint: (
                F.lit(0)
                if iteration < _PASSES_BY_ID
                else F.xxhash64(F.lit(iteration), endpoint)
            )
            for endpoint in "ab"
        }
        min_endpoint = F.least(
            *(
                F.struct(hashes[endpoint].alias("hash"), F.col(endpoint).alias("id"))
                for endpoint in "ab"
            )
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("choice")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("choice")["id"].alias("into"))
        )
        merge_mappings.append(mapping)
        relabelled_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = relabelled_edges.select(
            F.col("new_a").alias("a"), F.col("new_b").alias("b")
        )

    # Compose the mappings in reverse, starting with the smallest, so that each is joined only once.
    labels = edges.toDF("node", "component")
    for mapping in reversed(merge_mappings):
        joined_df = mapping.join(labels.toDF("into", "component"), "into", "left")
        labels = joined_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (``share``) from each source to each target.

    A self-loop with a null share preserves each node, its previous rank and its ``dead_end`` flag in every step.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    probability = damping * F.col("weight") / F.col("total")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", probability.alias("share")
    )
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    ).join(out_weights, "source", "left")
    return union_all(
        [
            transitions,
            self_loops.select(
                "source", "target", F.col("total").isNull().alias("dead_end")
            ),
        ]
    )


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, teleport_mass: float
) -> DataFrame:
    """Run ``_STEPS_PER_PASS`` power iteration steps, adding ``teleport_mass`` to every node in each step."""
    aggregations = (
        (teleport_mass + zero_if_null(F.sum(F.col("mass") * F.col("share")))).alias(
            "mass"
        ),
        F.max(F.when(F.col("share").isNull(), F.col("mass"))).alias("last_mass"),
        F.max("dead_end").alias("dead_end"),
    )
    for _ in range(_STEPS_PER_PASS):
        contributions = transitions.join(
            ranks.selectExpr("node as source", "mass"), "source"
        )
        ranks = contributions.groupBy(F.col("target").alias("node")).agg(*aggregations)
    return ranks


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over ``source`` - ``target`` edges weighted by ``weight``.

    The walk teleports to a random node with probability ``1 - damping``, and always from a dangling node. Iteration
    stops once the last step guarantees that every score is within the relative ``tolerance`` of its exact value.
    """
    transitions = materialize(_build_transitions(nodes, edges, damping))
    ranks = nodes.select("node", F.lit(1.0).alias("mass"))
    teleport_mass = 1.0 - damping
    checkpointer = IterationCheckpointer()
    while True:
        ranks = checkpointer.replace(
            _run_power_iterations(ranks, transitions, teleport_mass)
        )
        stats = ranks.agg(
            F.sum("mass").alias("total"),
            F.max(F.abs(F.col("mass") - F.col("last_mass"))).alias("change"),
            F.avg(
                F.col("mass") * F.when(F.col("dead_end"), 1.0).otherwise(1.0 - damping)
            ).alias("jumping"),
        ).first()
        # change / teleport_mass bounds the relative error of each rank and of their total; a score has both errors.
        if stats.total is None or stats.change / teleport_mass <= tolerance / (
            2 + tolerance
        ):
            return ranks.select(
                "node", (F.col("mass") / F.lit(stats.total)).alias("score")
            )
        teleport_mass = stats.jumping

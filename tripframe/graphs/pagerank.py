"""Weighted PageRank over many graphs at once, with one shuffle per iteration at any graph size.

Teleportation is uniform, so scores are proportional to the visit counts of random walks that start
once at every node and stop at their first teleport. Each iteration propagates the residual (the
mass of walks still active) along one edge. Plain iteration would need about 140 steps to converge.
Reduced rank extrapolation usually cuts that to a third: every few iterations, each graph restarts
from the linear combination of its recent states that minimises the residual.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, expr, lit, try_divide

from tripframe.scaling.hot_keys import find_hot_keys
from tripframe.scaling.joins import Lookup, join_lookups, fits_broadcast, salted_join
from tripframe.scaling.workspace import LoopCheckpointer, snapshot

_PASSES_PER_EXTRAPOLATION = 12
# A node's residual after the last extrapolation, and after each iteration since.
_STATE_COLUMNS = [f"walkers_{step}" for step in range(_PASSES_PER_EXTRAPOLATION + 1)]
# Successive states are nearly collinear. Ridge regularization keeps the linear system solvable.
_RIDGE = 1e-13


def pagerank(
    edges: DataFrame,
    graph: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute each node's `out_weight` and PageRank `score`.

    `edges` needs `source`, `target` and an integer `weight`. A random walk follows an edge with
    probability `damping`. Otherwise, and always from a dangling node, it teleports to a random node
    of its graph. The relative error of each score is at most `tolerance`.
    """
    node_key = [*graph, "source"]
    edges = snapshot(edges.select(*graph, "source", "target", "weight"))
    hot_keys = find_hot_keys(edges, node_key)
    endpoints = edges.select(*node_key, "weight").union(
        edges.select(*graph, "target", lit(0))
    )
    nodes = snapshot(
        endpoints.groupBy(*node_key).agg(F.sum("weight").alias("out_weight"))
    )
    transitions = snapshot(
        _build_transitions(edges, nodes, node_key, hot_keys, damping)
    )
    worst_case_weights = array_repeat(lit(-np.pi), len(_STATE_COLUMNS))
    can_broadcast = fits_broadcast(
        nodes.select(*graph).distinct().withColumn("mix", worst_case_weights)
    )

    def propagate(states: DataFrame, step: int) -> DataFrame:
        carried_columns = ["out_weight", "visits", *_STATE_COLUMNS[: step + 1]]
        messages = salted_join(
            transitions, states, node_key, "inner", hot_keys, ["target"]
        )
        return messages.groupBy(*graph, col("target").alias("source")).agg(
            *[
                expr(f"max(if(stays, {name}, null)) AS {name}")
                for name in carried_columns
            ],
            expr(f"sum({_STATE_COLUMNS[step]} * share) AS {_STATE_COLUMNS[step + 1]}"),
        )

    # Each node starts with a residual of 1, so the remaining residual bounds the relative error.
    checkpointer = LoopCheckpointer()
    ranks = nodes.withColumns({"visits": lit(0.0), _STATE_COLUMNS[0]: lit(1.0)})
    while not ranks.where(F.abs(_STATE_COLUMNS[0]) > tolerance / 2).isEmpty():
        states = checkpointer.advance(
            reduce(propagate, range(_PASSES_PER_EXTRAPOLATION), ranks)
        )
        weights = Lookup(_extrapolation_weights(states, graph), graph, can_broadcast)
        ranks = checkpointer.advance(
            _extrapolate(join_lookups(states, weights), node_key)
        )

    totals = Lookup(
        ranks.groupBy(*graph).agg(F.sum("visits").alias("total")), graph, can_broadcast
    )
    score = (col("visits") / col("total")).alias("score")
    return join_lookups(ranks, totals).select(
        *graph, col("source").alias("node"), "out_weight", score
    )


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    node_key: Sequence[str],
    hot_keys: DataFrame | None,
    damping: float,
) -> DataFrame:
    """Compute each edge's damped transition probability, `share`.

    Every node also gets a zero-probability self-loop, flagged `stays`, that only carries its
    earlier states through the aggregation.
    """
    share = damping * try_divide("weight", "out_weight")
    joined = salted_join(edges, nodes, node_key, "inner", hot_keys, ["target"])
    transitions = joined.select(
        *node_key, "target", share.alias("share"), lit(False).alias("stays")
    )
    return transitions.union(nodes.select(*node_key, "source", lit(0.0), lit(True)))


def _extrapolation_weights(states: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Compute each graph's extrapolation weights, `mix`: one per state, summing to 1.

    The weights minimise the sum over nodes of squared residual divided by visits. A plain iteration
    reduces this sum on any graph, even when mass concentrates in a hub, so convergence does not
    stall.
    """
    visits = expr(f"greatest(visits + {' + '.join(_STATE_COLUMNS)}, 1)")
    pairs = combinations_with_replacement(_STATE_COLUMNS, 2)
    products = ", ".join(f"sum({left} * {right} / visits)" for left, right in pairs)
    return (
        states.withColumn("visits", visits)
        .groupBy(*graph)
        .agg(expr(f"array({products}) AS products"))
        .select(
            *graph, arrow_udf(_solve_weights, "array<double>")("products").alias("mix")
        )
    )


def _solve_weights(products: pa.Array) -> pa.Array:
    """Solve for the least-squares weights, given the upper triangle of each graph's Gram matrix."""
    num_states = len(_STATE_COLUMNS)
    matrices, (rows, columns) = np.empty(
        (len(products), num_states, num_states)
    ), np.triu_indices(num_states)
    triangles = products.flatten().to_numpy().reshape(-1, len(rows))
    matrices[:, rows, columns] = matrices[:, columns, rows] = triangles
    scales = np.maximum(matrices.diagonal(axis1=1, axis2=2), 1e-200)[:, :, None] ** -0.5
    regularized = matrices * scales * scales.transpose(0, 2, 1) + _RIDGE * np.eye(
        num_states
    )
    weights = (np.linalg.solve(regularized, scales) * scales)[:, :, 0]
    return pa.array(
        list(weights / weights.sum(axis=1, keepdims=True)), pa.list_(pa.float64())
    )


def _extrapolate(states: DataFrame, node_key: Sequence[str]) -> DataFrame:
    """Combine each node's states using the `mix` weights.

    A state's visits include the residuals of all earlier states.
    """

    def weighted_sum(terms: Sequence[str]) -> str:
        return " + ".join(f"mix[{step}] * ({term})" for step, term in enumerate(terms))

    prefix_sums = [
        " + ".join(["0", *_STATE_COLUMNS[:step]]) for step in range(len(_STATE_COLUMNS))
    ]
    visits = expr(f"visits + {weighted_sum(prefix_sums)} AS visits")
    return states.select(
        *node_key,
        "out_weight",
        visits,
        expr(f"{weighted_sum(_STATE_COLUMNS)} AS {_STATE_COLUMNS[0]}"),
    )

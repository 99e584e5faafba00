"""Optimal paths of any length, computed by relaxing edges until the node labels converge.

A path begins with an edge marked `is_start`. The result has one row per graph and reachable
`target`: its `label`, the smallest `source` that yields that label, and `direct_label`, the minimum
label over single start edges.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tripframe.graphs.bundles import number_nodes, solve_graphs
from tripframe.scaling.joins import Lookup, join_lookups, fits_broadcast
from tripframe.scaling.workspace import LoopCheckpointer
from tripframe.schemas import LONG, STRING, build_schema

_RESULT_SCHEMA = build_schema(
    target=STRING, label=LONG, source=STRING, direct_label=LONG
)
_UNREACHED = np.iinfo(np.int64).max


def shortest_paths(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Label each node with its minimum total edge `cost`. Costs must be positive integers."""
    unconstrained_links = links.withColumns(
        {"value": col("cost").cast("long"), "deadline": lit(_UNREACHED - 1)}
    )
    return _compute_min_labels(unconstrained_links, graph, carry=1)


def earliest_paths(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Label each node with the earliest `arrival` among edges reachable by their `deadline`."""
    return _compute_min_labels(
        links.withColumnRenamed("arrival", "value"), graph, carry=0
    )


def _compute_min_labels(
    links: DataFrame, graph: Sequence[str], carry: int
) -> DataFrame:
    """Minimize `value + carry * label` per target over edges whose source label meets the deadline."""
    return solve_graphs(
        links.select(*graph, "source", "target", "is_start", "deadline", "value"),
        graph,
        partial(_relax_in_task, graph=graph, carry=carry),
        partial(_relax_with_joins, graph=graph, carry=carry),
        _RESULT_SCHEMA,
    )


def _relax_in_task(
    links: pd.DataFrame, graph: Sequence[str], carry: int
) -> pd.DataFrame:
    nodes, source, target = number_nodes(links, graph)
    value = links["value"].to_numpy()
    deadline = links["deadline"].to_numpy()
    is_start = links["is_start"].to_numpy()

    def min_per_target(values: np.ndarray) -> np.ndarray:
        minimums = np.full(len(nodes), _UNREACHED)
        np.minimum.at(minimums, target, values)
        return minimums

    candidate = np.where(is_start, value, _UNREACHED)
    direct_label = label = min_per_target(candidate)
    improved = label < _UNREACHED
    while improved.any():
        active = improved[source] & (label[source] <= deadline) & ~is_start
        candidate[active] = value[active] + carry * label[source[active]]
        previous_label = label
        label = min_per_target(candidate)
        improved = label < previous_label

    reached = label < _UNREACHED
    best_source = min_per_target(
        np.where(candidate == label[target], source, _UNREACHED)
    )
    return nodes.loc[reached, list(graph)].assign(
        target=nodes["node"][reached],
        label=label[reached],
        source=nodes["node"].to_numpy()[best_source[reached]],
        direct_label=pd.arrays.IntegerArray(direct_label, direct_label == _UNREACHED)[
            reached
        ],
    )


def _relax_with_joins(links: DataFrame, graph: Sequence[str], carry: int) -> DataFrame:
    node_keys = [*graph, "target"]
    checkpointer = LoopCheckpointer()
    labels = checkpointer.advance(
        links.where("is_start")
        .groupBy(*node_keys)
        .agg(F.min(struct(col("value").alias("label"), "source")).alias("best"))
        .withColumns({"direct_label": col("best.label"), "lowered": lit(True)})
    )
    candidate = struct((col("value") + carry * col("label")).alias("label"), "source")
    while not labels.where("lowered").isEmpty():
        frontier = (
            labels.where("lowered")
            .select(*node_keys, "best.label")
            .toDF(*graph, "source", "label")
        )
        lookup = Lookup(frontier, [*graph, "source"], fits_broadcast(frontier))
        candidates = (
            join_lookups(links.where(~col("is_start")), lookup, how="inner")
            .where(col("label") <= col("deadline"))
            .select(*node_keys, candidate.alias("best"))
        )
        labels = checkpointer.advance(
            labels.withColumn("before", col("best.label"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(*node_keys)
            .agg(
                F.min("best").alias("best"),
                F.min("direct_label").alias("direct_label"),
                (~F.min("best.label").eqNullSafe(F.min("before"))).alias("lowered"),
            )
        )
    return labels.select(*node_keys, "best.*", "direct_label")

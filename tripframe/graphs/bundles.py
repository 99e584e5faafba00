"""Run an algorithm on many independent graphs, choosing a strategy by graph size.

An iterative join shuffles all edges on every iteration, and the deepest graph determines the
iteration count for all of them. Most graphs here, such as the flights of one trip or day, are
small. These are shuffled once into hash buckets and solved with array operations inside a task.
Only graphs too large for that use iterative joins, so no task ever holds an unbounded group.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tripframe.scaling.hot_keys import SALT_BUCKETS_PER_PARTITION
from tripframe.scaling.joins import join_lookups, build_aggregate_lookup
from tripframe.scaling.limits import SHUFFLE_PARTITIONS, TASK_GRAPH_LINKS
from tripframe.scaling.workspace import materialize, snapshot
from tripframe.schemas import only, build_schema

# Target a bucket size well below the limit, leaving headroom for hash collisions between graphs.
_BUNDLES_PER_LIMIT = 4


def solve_graphs(
    edges: DataFrame,
    graph: Sequence[str],
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
    result_schema: StructType,
) -> DataFrame:
    """Apply one of two equivalent solvers to each graph, identified by the `graph` key columns.

    Both take all edges of several graphs and return the `graph` and `result_schema` columns.
    """
    edges = materialize(edges)
    edge_limit = TASK_GRAPH_LINKS.of(edges)
    sizes = edges.groupBy(*graph).agg(count("*").alias("graph_links"))
    total_edges, max_graph_edges = (
        sizes.agg(F.sum("graph_links"), F.max("graph_links")).fillna(0).first()
    )
    min_buckets = SALT_BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.of(edges)
    num_buckets = max(
        math.ceil(total_edges * _BUNDLES_PER_LIMIT / edge_limit), min_buckets
    )

    def solve_in_buckets(small_graphs: DataFrame) -> DataFrame:
        bucketed = small_graphs.groupBy(pmod(xxhash64(*graph), lit(num_buckets)))
        schema = build_schema(only(edges.schema, *graph), result_schema)
        return bucketed.applyInPandas(lambda pdf: local_solver(pdf), schema)

    if max_graph_edges <= edge_limit:
        return solve_in_buckets(edges)
    flagged = join_lookups(
        edges,
        build_aggregate_lookup(sizes.where(col("graph_links") > edge_limit), graph),
    )
    small_graphs = flagged.where(col("graph_links").isNull()).drop("graph_links")
    large_graphs = flagged.where(col("graph_links").isNotNull()).drop("graph_links")
    return solve_in_buckets(small_graphs).unionByName(
        distributed_solver(snapshot(large_graphs))
    )


def number_nodes(
    edges: pd.DataFrame, graph: Sequence[str]
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return a bucket's nodes, and the source and target node indices of each edge.

    The nodes are sorted by graph and name, and have the `graph` columns, `node` and `graph_no`.
    """
    graph_ids = np.tile(edges.groupby(list(graph)).ngroup().to_numpy(), 2)
    name_codes, names = pd.factorize(
        pd.concat([edges["source"], edges["target"]]), sort=True
    )
    _, first_indices, node_indices = np.unique(
        graph_ids * len(names) + name_codes, return_index=True, return_inverse=True
    )
    nodes = edges[list(graph)].iloc[first_indices % len(edges)].reset_index(drop=True)
    nodes = nodes.assign(
        node=names[name_codes[first_indices]], graph_no=graph_ids[first_indices]
    )
    return nodes, node_indices[: len(edges)], node_indices[len(edges) :]

"""Split a group's pairwise comparisons into bounded-size tiles and prune the resulting edges."""

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from tripframe.scaling.limits import SHUFFLE_PARTITIONS


def salt_bucket(key: str, num_buckets: Column) -> Column:
    """Return a row's salt bucket within its group. Deterministic across task retries."""
    return pmod(xxhash64(lit("slice"), key), num_buckets)


def by_tile(rows: DataFrame, *tile: str) -> GroupedData:
    """Group by tile. Tiles are small but compute-heavy, so Spark must not coalesce partitions."""
    return rows.repartition(SHUFFLE_PARTITIONS.of(rows), *tile).groupBy(*tile)


def lowest_reachable(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each id to the minimum id of its connected component.

    Edges connect `ids[left]` to `ids[right]`.
    """
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left = node_indices[left]
    right = node_indices[right]
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return nodes[root[node_indices]]

"""Exact top-k maximum inner product search over norm-sorted, SVD-rotated vectors.

Based on Li et al., "FEXIPRO" (2017). Candidates are scanned in descending norm order, and a query
terminates early once the product of the norms falls below its k-th best score. Until then, a pair
is pruned if its partial inner product over the top singular directions, plus the Cauchy-Schwarz
bound on the remainder, is below that score. Only the remaining pairs are scored exactly, using
integer arithmetic.

Candidates are range-partitioned into shards by descending norm, and queries are split into blocks.
Each task searches one shard for one block, so memory is bounded and no broadcast is needed. Shards
are searched in waves of increasing size. Each query's current k-th best score is its threshold for
the next wave: it skips shards whose norms are too small and returns only hits that meet the
threshold. Even when norm pruning is ineffective, a query returns only a small multiple of k rows
per wave rather than k per shard.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from tripframe.llm.batches import as_matrix
from tripframe.llm.embedding_duplicates import is_finite_vector
from tripframe.llm.tiles import salt_bucket
from tripframe.scaling.hot_keys import explode_salts
from tripframe.scaling.joins import merge_join
from tripframe.scaling.limits import SHUFFLE_PARTITIONS
from tripframe.scaling.picks import top_n_per_key
from tripframe.scaling.workspace import LoopCheckpointer, snapshot
from tripframe.schemas import INT, LONG, build_schema
from tripframe.sources.tables import empty_table

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Partial inner products use the top directions covering this fraction of the total squared norm.
_HEAD_ENERGY = 0.85
# Tolerance added to bounds, relative to the product of the norms; far exceeds any rounding error.
_ROUNDING = 1e-9
_QUERIES_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 1024
_COMPONENTS_AT_ONCE = 2**20
# Factor by which the total number of searched shards grows with each wave.
_WAVE_GROWTH = 8
# Maximum number of norms collected to the driver per wave to route queries to shards.
_MILESTONES = 64
_FOUND = build_schema(query_id=LONG, id=LONG, score=LONG)


class Hits(NamedTuple):
    """Search results as parallel arrays of query row index, candidate id and inner product."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to floor(scale * x); return null if any is null or non-finite."""
    quantised = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), quantised)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 32_768,
    block_rows: int = 32_768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, candidate id, `score`.

    Both inputs need an id and an integer vector (see `quantise`); other columns are ignored.
    Candidates with the query's own id are excluded, and ties are broken by lowest id. Rows with a
    null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. Duplicate candidates are ranked separately; queries are deduplicated
    by id, keeping the minimum vector. Reduce `shard_rows` and `block_rows` for vectors with many
    hundreds of dimensions.
    """
    unique_queries = (
        _valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("vector"))
    )
    query_vectors = snapshot(_with_norm(unique_queries.toDF("id", "vector")))
    query_count = query_vectors.count()
    shards = max(ceil(candidates.count() / shard_rows), 1)
    sharded_candidates = _shard_by_norm(
        _valid_vectors(candidates, id_column, vector_column), shards, k
    )

    spark = candidates.sparkSession
    checkpointer = LoopCheckpointer()
    top_k = empty_table(spark, build_schema(_FOUND, rank=INT))
    for wave in _shard_waves(shards):
        thresholds = (
            top_k.where(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "to_reach")
        )
        wave_candidates = sharded_candidates.where(
            col("shard").between(wave[0], wave[-1])
        )
        routed_queries = _route_queries(
            merge_join(query_vectors, thresholds, ["id"], "left"), wave_candidates, wave
        )
        cores_per_shard = spark.sparkContext.defaultParallelism // len(wave)
        blocks = max(
            ceil(query_count / block_rows),
            min(cores_per_shard, query_count // _QUERIES_AT_ONCE),
            1,
        )
        hits = _search_wave(
            routed_queries, wave_candidates, len(wave), blocks, k
        ).union(top_k.drop("rank"))
        top_k = checkpointer.advance(
            top_n_per_key(hits, ["query_id"], [desc("score"), "id"], k, "rank")
        )
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _valid_vectors(side: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = side.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    )
    return vectors.toDF("id", "vector").dropna().where(forall("vector", isnotnull))


def _with_norm(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.withColumn("norm", sqrt(squared_norm))


def _shard_by_norm(candidates: DataFrame, shards: int, k: int) -> DataFrame:
    """Return eligible candidates with their `norm` and `shard`. Shard 0 has the largest norms."""
    # Identical vectors tie, so keep only their k lowest ids, plus one in case of a self-match.
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    eligible = (
        candidates.withColumn("place", id_rank)
        .where(col("place") <= k + 1)
        .drop("place")
    )
    partitioned = _with_norm(eligible).repartitionByRange(shards, desc("norm"), "id")
    # Range partition boundaries can change between evaluations, so materialise the result once.
    return snapshot(partitioned.withColumn("shard", spark_partition_id()))


def _shard_waves(shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < shards:
        yield range(start, min(end, shards))
        start, end = end, end * _WAVE_GROWTH


def _route_queries(queries: DataFrame, members: DataFrame, wave: range) -> DataFrame:
    """Replicate each query to every `shard` in the wave whose norms could meet its `to_reach`."""
    shard_bucket = floor((col("shard") - wave[0]) / ceil(len(wave) / _MILESTONES))
    bucket_bounds = (
        members.groupBy(shard_bucket).agg(F.max("shard"), F.max("norm")).collect()
    )
    reachable_shards = [
        when(col("norm") * (max_norm * (1 + _ROUNDING)) >= col("to_reach"), shard)
        for _, shard, max_norm in bucket_bounds
    ]
    last_shard = array_max(array(*reachable_shards).cast("array<int>"))
    queries = queries.withColumn("to_reach", coalesce("to_reach", lit(_LOWEST)))
    return queries.withColumn("shard", explode(sequence(lit(wave[0]), last_shard)))


def _search_wave(
    visits: DataFrame, members: DataFrame, shards: int, blocks: int, k: int
) -> DataFrame:
    """Return the top `k` candidates scoring at least `to_reach` for each query and shard."""
    num_blocks = lit(blocks).cast("long")
    combined = visits.withColumn("block", salt_bucket("id", num_blocks)).unionByName(
        members.withColumn("block", explode_salts(num_blocks)), allowMissingColumns=True
    )
    num_tasks = min(blocks * shards, SHUFFLE_PARTITIONS.of(combined))
    return (
        combined.withColumn(
            "task", ((col("block") * shards + col("shard")) % num_tasks).cast("int")
        )
        .drop("norm")
        .repartitionById(num_tasks, "task")
        .groupBy("task", "block", "shard")
        .applyInArrow(lambda cell: _search_cell(cell, k), _FOUND)
    )


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    is_query = cell["to_reach"].is_valid().to_numpy()
    if not is_query.any():
        return pa.table(dict.fromkeys(_FOUND.names, np.empty(0, np.int64)))
    dim = max(pc.max(pc.list_value_length(cell["vector"])).as_py(), 1)
    vectors = as_matrix(cell["vector"], dim)
    ids = cell["id"].to_numpy()
    shard = NormSortedShard(ids[~is_query], vectors[~is_query])
    hits = shard.search(
        ids[is_query], vectors[is_query], k, cell["to_reach"].drop_null().to_numpy()
    )
    return pa.table(
        {
            "query_id": ids[is_query][hits.query],
            "id": hits.candidate,
            "score": hits.score,
        }
    )


class NormSortedShard:
    """Index of integer vectors by descending norm. `multiplied` counts the pairs scored exactly."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        float_vectors = vectors.astype(np.float64)
        _, energy, directions = np.linalg.svd(
            float_vectors.T @ float_vectors, hermitian=True
        )
        self.rotation = directions.T
        self.head = int(energy.cumsum().searchsorted(_HEAD_ENERGY * energy.sum())) + 1
        norms = np.linalg.norm(float_vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.norms = norms[order]
        self.outlines = self._outline(float_vectors)[order]
        self.multiplied = 0

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_score: np.ndarray | int = _LOWEST,
    ) -> Hits:
        """Return each query's top `k` hits of at least `min_score`, best first, skipping its id."""
        # Scores are clamped at the int64 minimum, so that threshold must not prune any pair.
        thresholds = np.where(
            min_score > _LOWEST, min_score, np.full(len(ids), -np.inf)
        )
        results = [Hits(*np.empty((3, 0), np.int64))]
        for start in range(0, len(ids), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            hits = self._scan(ids[batch], queries[batch], k, thresholds[batch])
            results.append(hits._replace(query=hits.query + start))
        return Hits(*map(np.concatenate, zip(*results)))

    def _outline(self, vectors: np.ndarray) -> np.ndarray:
        """Reduce each vector to its top rotated components, residual norm and rounding margin.

        The inner product of two reduced vectors is an upper bound on that of the originals.
        """
        rotated = vectors @ self.rotation
        residual_norm = np.linalg.norm(rotated[:, self.head :], axis=1)
        margin = np.sqrt(_ROUNDING) * np.linalg.norm(vectors, axis=1)
        return np.column_stack([rotated[:, : self.head], residual_norm, margin])

    def _scan(
        self, ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> Hits:
        float_queries = queries.astype(np.float64)
        reduced_queries = self._outline(float_queries)
        norms = np.linalg.norm(float_queries, axis=1) * (1 + _ROUNDING)
        top_k = Hits(*np.empty((3, 0), np.int64))
        start = 0
        batch_size = 2 * k
        while start < len(self.ids):
            active = np.flatnonzero(norms * self.norms[start] >= thresholds)
            if not len(active):
                break
            upper_bounds = (
                reduced_queries[active] @ self.outlines[start : start + batch_size].T
            )
            row, column = np.nonzero(upper_bounds >= thresholds[active, None])
            query_idx = active[row]
            candidate_idx = start + column
            scores = self._scores(queries, query_idx, candidate_idx)
            is_hit = (scores >= thresholds[query_idx]) & (
                self.ids[candidate_idx] != ids[query_idx]
            )
            new_hits = (
                query_idx[is_hit],
                self.ids[candidate_idx[is_hit]],
                scores[is_hit],
            )
            merged = Hits(*map(np.concatenate, zip(top_k, new_hits)))
            order = np.lexsort((merged.candidate, ~merged.score, merged.query))
            ranks = np.arange(len(order)) - merged.query[order].searchsorted(
                merged.query[order]
            )
            top_k = Hits(*(values[order[ranks < k]] for values in merged))
            kth_idx = order[(ranks == k - 1) & (merged.score[order] > _LOWEST)]
            thresholds[merged.query[kth_idx]] = merged.score[kth_idx]
            start = start + batch_size
            batch_size = min(2 * batch_size, _CANDIDATES_AT_ONCE)
        return top_k

    def _scores(
        self, queries: np.ndarray, query: np.ndarray, place: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products for the given index pairs, in batches to bound memory."""
        self.multiplied += len(query)
        scores = np.empty(len(query), np.int64)
        could_overflow = (
            self.norms[0] * np.linalg.norm(queries, axis=1).max() > _HIGHEST / 2
        )
        batch_size = max(_COMPONENTS_AT_ONCE // queries.shape[1], 1)
        for start in range(0, len(query), batch_size):
            batch = slice(start, start + batch_size)
            left = queries[query[batch]]
            right = self.vectors[place[batch]]
            if could_overflow:
                scores[batch] = (
                    (left.astype(object) * right).sum(axis=1).clip(_LOWEST, _HIGHEST)
                )
            else:
                scores[batch] = np.einsum("ij,ij->i", left, right)
        return scores

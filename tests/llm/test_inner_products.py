import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_clashing_columns
from tripframe.llm import inner_products
from tripframe.llm.inner_products import NormSortedShard, quantise, top_inner_products

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (
                max(
                    -(2**63), min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda hit: (-hit[0], hit[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_rows": 150, "block_rows": 20}, {"shard_rows": 5}]
)
def test_top_k_matches_brute_force(spark, sizes):
    rng = np.random.default_rng(2)
    varied = (
        (rng.normal(size=(500, 8)) * rng.lognormal(3, 1, (500, 1))).astype(int).tolist()
    )
    tied = rng.integers(-1, 2, (200, 8)).tolist()
    edge_cases = [
        [0] * 8,
        [],
        [5],
        [1] * 12,
        [2**40] * 8,
        [-(2**40)] * 8,
        *[varied[0]] * 30,
    ]
    rows = list(enumerate([*edge_cases, *varied, *tied]))
    query_rows = rows[:8] + rows[8::20]
    queries, candidates = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (query_rows, rows)
    )
    actual = top_inner_products(queries, with_clashing_columns(candidates), 10, **sizes)
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(
        query_rows, rows, 10
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    finite_rows = [
        (10, [0.5, -0.3]),
        (11, [-0.1, 1.0]),
        (11, [-0.1, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *finite_rows],
        "vec_id long, embedding array<double>",
    )
    df = df.withColumn("embedding", quantise(col("embedding"), 4))
    actual = top_inner_products(df, df).collect()
    assert sorted(map(tuple, actual)) == [
        (10, 1, 11, -10),
        (10, 2, 11, -10),
        (11, 1, 10, -10),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = spark.createDataFrame([(1, [1])], VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert top_inner_products(non_empty_df, empty_df).collect() == []
    assert top_inner_products(empty_df, non_empty_df).collect() == []


@pytest.mark.parametrize("spread", [0, 1])
def test_bounds_prune_most_pairs(spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 64)) * rng.lognormal(5, spread, (20_000, 1))
    vectors = vectors.astype(np.int64)
    ids = np.arange(20_000)
    shard = NormSortedShard(ids, vectors)
    hits = shard.search(ids[:100], vectors[:100], 10)
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -1)
    assert (hits.score.reshape(100, 10) == -np.sort(-scores)[:, :10]).all()
    assert shard.multiplied < 0.1 * scores.size


def search_and_count(spark, monkeypatch, vectors):
    """Verify 40 queries against 64 shards and return the total shard visits and rows returned."""
    search_wave = inner_products._search_wave
    counts = []

    def search_wave_spy(visits, *args):
        hits = search_wave(visits, *args)
        counts.append((visits.count(), hits.count()))
        return hits

    monkeypatch.setattr(inner_products, "_search_wave", search_wave_spy)
    rows = list(enumerate(vectors.astype(int).tolist()))
    queries, candidates = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (rows[:40], rows)
    )
    actual = top_inner_products(queries, candidates, 5, shard_rows=len(rows) // 64)
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(rows[:40], rows, 5)
    return np.sum(counts, axis=0)


def test_queries_skip_low_norm_shards(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3200, 8)) * rng.lognormal(5, 1, (3200, 1))
    visit_count, _ = search_and_count(spark, monkeypatch, vectors)
    assert visit_count < 0.1 * 40 * 64


def test_equal_norm_shards_return_few_rows(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(3200, 16))
    vectors *= 1024 / np.linalg.norm(vectors, axis=1, keepdims=True)
    visit_count, row_count = search_and_count(spark, monkeypatch, vectors)
    assert visit_count == 40 * 64
    assert row_count < 0.3 * 5 * visit_count


@pytest.mark.parametrize("query", [[1, 0], [0, 0], [2**62, 0], [-(2**62), 0]])
def test_ties_break_by_lowest_id_even_in_later_low_norm_shard(spark, query):
    rows = [(vec_id, [4, vec_id]) for vec_id in range(12)]
    queries, candidates = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in ([(99, query)], rows)
    )
    actual = top_inner_products(queries, candidates, 2, shard_rows=3)
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(
        [(99, query)], rows, 2
    )

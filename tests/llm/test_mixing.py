import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit
from pytest import approx

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    uses_python_worker,
    with_clashing_columns,
    words_of,
)
from tests.support.settings import session_settings
from tripframe.llm import queries
from tripframe.llm.mixing import (
    round_robin_weights,
    named_weights,
    plan_mix,
    repeat_rows,
)


def corpus(**documents_per_source):
    rng = random.Random(0)
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return [
        (i, "word " * rng.randint(1, 40), source) for i, source in enumerate(sources)
    ]


def assert_near_targets(planned, max_epochs=3):
    by_source = defaultdict(list)
    for row in planned:
        by_source[row.source].append(row)
    for rows in by_source.values():
        repeats = {row.repeats for row in rows}
        assert max(repeats) <= min(max_epochs, min(repeats) + 1)
        sampled_words = sum(row.size * row.repeats for row in rows)
        assert (
            abs(sampled_words - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 1000-word budget, the null source is capped first. That raises b from 286 to 485, above its cap of 300.
    sizes = {"B": 600, "b": 100, None: 10, "A": 290}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    weight_fn = named_weights({"A": 1, "B": 1, "b": 2}, others=3)
    planned = plan_mix(spark.createDataFrame(rows, DOCUMENT_SCHEMA), weight_fn)
    assert not uses_python_worker(planned)
    targets = dict(planned.select("source", "target").collect())
    assert targets == approx({None: 30, "b": 300, "A": 335, "B": 335})


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    names = [*sorted([*(f"s{i}" for i in range(500)), "", "Z", "é", "￿", "😀"]), None]
    sources = spark.createDataFrame(zip(reversed(names)), "source string")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = dict(round_robin_weights([1, 2, 3])(sources).collect())
    assert weights == {name: i % 3 + 1 for i, name in enumerate(names)}


def test_sources_are_near_targets_regardless_of_partitioning(spark, any_limits):
    docs = spark.createDataFrame(
        corpus(hot=3000, b=900, c=700, tiny=1), DOCUMENT_SCHEMA
    )
    weight_fn = round_robin_weights([1, 2, 3])
    planned = plan_mix(docs, weight_fn).orderBy("doc_id").collect()
    assert_near_targets(planned)
    assert (
        plan_mix(docs.repartition(5), weight_fn).orderBy("doc_id").collect() == planned
    )


def test_sample_depends_on_seed_and_budget_can_exceed_all_caps(spark):
    docs = spark.createDataFrame(corpus(a=200, unwanted=5), DOCUMENT_SCHEMA)
    options = {"weigh": named_weights({"a": 1}), "budget_share": 9, "max_epochs": 1.5}
    first_plan, second_plan = (
        plan_mix(docs, seed=seed, **options).orderBy("doc_id").collect()
        for seed in (1, 2)
    )
    assert_near_targets(first_plan, max_epochs=2)
    assert first_plan != second_plan
    assert {row.source: row.target / row.source_size for row in first_plan} == {
        "a": 1.5,
        "unwanted": 0,
    }


def test_edge_case_rows_are_planned_and_repeated(spark):
    long_text = "w\x0bw w " * 100_000
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, long_text, "y"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    planned = plan_mix(docs, round_robin_weights([1]))
    assert [
        (r.size, r.repeats, r.draw) for r in planned.orderBy("doc_id").collect()
    ] == [
        *[(0, 0, "extra")] * 2,
        *[(2, 3, "extra")] * 2,
        (200_000, 1, "extra"),
    ]
    repeat_counts = Counter(
        map(tuple, repeat_rows(planned).select("doc_id", "epoch").collect())
    )
    assert repeat_counts == {(2, 0): 2, (2, 1): 2, (2, 2): 2, (3, 0): 1}
    assert plan_mix(docs.where(lit(False)), round_robin_weights([1])).collect() == []


def reference_targets(sizes):
    """Compute targets for round-robin weights 1, 2, 3 by water-filling, capping one source at a time."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while weights:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if weight * level > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {name: weight * level for name, weight in weights.items()}
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]
    return targets


def test_source_mix_targets_match_reference_water_filling(spark, tmp_path):
    rng = random.Random(1)
    sizes = {
        name: int(2 ** rng.uniform(-1, 12))
        for name in [None, "", "é", *"AaBbCcDdEeFfGgHh"]
    }
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mixed = queries.source_mix(spark, str(tmp_path)).collect()
    expected = reference_targets(sizes)
    assert (
        3
        < sum(expected[name] == 3 * size for name, size in sizes.items())
        < len(sizes) - 1
    )
    assert {rows[row.doc_id][2]: row.target for row in mixed} == approx(expected)


def test_sample_data_targets_sum_to_total_word_count(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = queries.source_mix(spark, data_dir).join(docs, "doc_id").collect()
    assert all(row.size == len(words_of(row.text)) for row in mixed)
    assert all(row.taken == row.size * row.repeats for row in mixed)
    targets = {row.source: row.target for row in mixed}
    assert sum(targets.values()) == approx(sum(row.size for row in mixed))
    assert targets == approx(
        reference_targets({row.source: row.source_size for row in mixed})
    )
    assert_near_targets(mixed)

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, when
from pytest import approx

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_clashing_columns,
)
from tripframe.llm import queries
from tripframe.llm.boosted_trees import BoostingParams, fit_forest
from tripframe.llm.quality import fit_quality_model, score_quality
from tripframe.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_for_short_null_and_blank_texts():
    stats = compute_text_statistics(
        pa.array([None, " go go go STOP!\n\n$5 Fine.\n$5 Fine.", " \n"])
    )
    actual = dict(zip(STATISTIC_NAMES, stats[1]))
    expected = {
        "words": 8,
        "mean_word_length": 25 / 8,
        "shouted_words": 1 / 8,
        "words_with_symbols": 2 / 8,
        "distinct_words": 4 / 8,
        "commonest_word": 2 / 8,
        "doubled_words": 2 / 8,
        "distinct_word_pairs": 5 / 7,
        "distinct_lines": 2 / 3,
        "finished_lines": 1,
    }
    assert {name: actual[name] for name in expected} == approx(expected)
    assert not stats[[0, 2]].any()


def test_forest_learns_feature_interaction_and_matches_per_row_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.2)).astype(float)
    forest = fit_forest(rows[:2000], labels[:2000], BoostingParams(feature_share=1))
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    margins = [
        forest.prior + sum(traverse(row, *tree) for tree in zip(*forest[1:]))
        for row in rows[:20]
    ]
    assert forest.probabilities(rows[:20]) == approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_histogram_splits_match_exhaustive_search():
    # Each feature has fewer distinct values than bins, so binning preserves every candidate split.
    rng = np.random.default_rng(1)
    params = BoostingParams(trees=4, depth=3, feature_share=1)
    rows = rng.integers(0, 12, (900, 5)).astype(np.float32)
    labels = (
        rng.random(900) < (rows[:, 0] * rows[:, 1] + 5 * rows[:, 3]) / 150
    ).astype(float)

    def grow_tree(node_mask, residuals, hessians, depth):
        """Return each row's leaf value, using an exhaustive split search at every node."""

        def score(mask):
            return residuals[mask].sum() ** 2 / (hessians[mask].sum() + params.l2)

        left_masks = [
            node_mask & (column <= value) for column in rows.T for value in range(12)
        ]
        splits = [(left, node_mask & ~left) for left in left_masks]
        splits = [
            split for split in splits if min(map(np.sum, split)) >= params.min_leaf_rows
        ]
        best_split = max(splits, key=lambda split: sum(map(score, split)), default=())
        if depth and sum(map(score, best_split)) - score(node_mask) > params.min_gain:
            return sum(
                grow_tree(child, residuals, hessians, depth - 1) for child in best_split
            )
        return (
            node_mask
            * residuals[node_mask].sum()
            / (hessians[node_mask].sum() + params.l2)
        )

    forest = fit_forest(rows, labels, params)
    margins = np.full(len(rows), forest.prior)
    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-margins))
        leaves = grow_tree(
            labels >= 0, labels - probs, probs * (1 - probs), params.depth
        )
        margins += params.learning_rate * leaves
    assert forest.probabilities(rows) == approx(1 / (1 + np.exp(-margins)))


def test_scores_use_full_text_and_ignore_other_columns(spark):
    # Synthetic data: a low-quality text is a single repeated word.
    texts = [
        " ".join(random_words(i, 50 + i) if i % 2 else random_words(i, 1) * (50 + i))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(200)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    model = fit_quality_model(docs, labels, max_examples=120)
    refit_model = fit_quality_model(
        docs.repartition(3), labels.repartition(5), max_examples=120
    )
    assert all(map(np.array_equal, model, refit_model))

    good_text = " ".join(random_words(999, 150))
    rows = [(None, None, None), (1, "", "a"), (2, good_text, "a"), (2, good_text, "b")]
    rows.append((3, good_text + " junk" * 300_000, None))
    scored_df = score_quality(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), model
    )
    null, empty, good, duplicate, junk = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert 0 <= null == empty <= 1 and junk < 0.1 and 0.9 < good == duplicate


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
    )
    assert [
        row.score for row in score_quality(documents(spark, ["a"]), model).collect()
    ] == [0.5]
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, samples, tmp_path
):
    sample_dir = samples / "sf0.01"
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = sorted(queries.quality_scores(spark, str(sample_dir)).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    true_labels = dict(labels.select("doc_id", "quality").collect())
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0

    flipped = when(queries.in_fold(0), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores

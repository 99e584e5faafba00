"""Test the models' non-predicted columns, held-out accuracy and absence of target leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, log, regexp_replace, when

from tests.support.brute_force import area_under_roc
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.rows import FRIDAY, at, route, table
from tripframe.models.destination_kinds import (
    cluster_profiles,
    build_destination_profiles,
)
from tripframe.models.fare_estimates import FareModel, estimate_fares
from tripframe.models.fare_rises import predict_rises
from tripframe.models.lowcost_scores import score_carriers
from tripframe.plans import predictions, predictions_sql
from tripframe.sources.tables import read_table


@pytest.fixture
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.mark.parametrize(
    ("query", "facts", "learned", "highest"),
    [
        (
            predictions.estimate_missing_fares,
            predictions_sql.ROUTES_TO_ESTIMATE,
            "estimate",
            1e5,
        ),
        (
            predictions.predict_fare_rise,
            predictions_sql.FARE_SNAPSHOTS,
            "probability",
            1,
        ),
        (
            predictions.spot_lowcost_carriers,
            predictions_sql.CARRIERS_TO_SCORE,
            "score",
            1,
        ),
        (
            predictions.cluster_destinations,
            predictions_sql.DESTINATION_PROFILES,
            "cluster_no",
            5,
        ),
    ],
    ids=["fares", "rises", "carriers", "clusters"],
)
def test_output_matches_reference_sql_and_predictions_are_in_range(
    spark, data_dir, query, facts, learned, highest
):
    result = query(spark, data_dir)
    assert_same_rows(result.drop(learned), run_sql(data_dir, facts))
    assert all(0 <= value <= highest for value in values(result, learned))


def test_fare_estimates_beat_median_baseline_on_held_out_harvests(spark, large_dir):
    train_df = read_table(spark, large_dir, "routes").where(col("harvest_id") % 5 != 0)
    median = np.median(values(train_df.dropna(subset="minFare"), "minFare"))
    eval_df = predictions.estimate_missing_fares(spark, large_dir).dropna()
    fares, estimates = np.array(values(eval_df, "minFare", "estimate")).T
    assert np.abs(estimates - fares).mean() <= 0.75 * np.abs(median - fares).mean()


def test_held_out_fares_do_not_leak_into_estimates(spark, odd_dir):
    routes = read_table(spark, odd_dir, "routes")
    held_out = col("harvest_id") == 1
    modified_df = routes.withColumn(
        "minFare", when(held_out, 999.0).otherwise(col("minFare"))
    )
    before, after = (
        estimate_fares(df, held_out).drop("minFare") for df in (routes, modified_df)
    )
    assert_same_rows(after, before)


def test_reloaded_fare_model_estimates_unseen_routes(spark, odd_dir, tmp_path):
    model = FareModel.fit(read_table(spark, odd_dir, "routes"))
    model.save(f"{tmp_path}/model")
    unseen_route = route("SEN", "NEW", at(FRIDAY, "18:00"), None, arrival_latitude=None)
    routes = table(spark, "routes", [unseen_route])
    (estimate,) = values(
        FareModel.load(f"{tmp_path}/model").estimate(routes), "estimate"
    )
    assert [estimate] == values(
        model.estimate(routes), "estimate"
    ) and 0 < estimate < 270


def test_fare_rise_predictions_meet_auc_threshold_after_cutoff(spark, large_dir):
    eval_df = predictions.predict_fare_rise(spark, large_dir).where("held_out").dropna()
    assert area_under_roc(values(eval_df, "probability", "rose")) >= 0.62


def test_quotes_after_cutoff_do_not_leak_into_earlier_probabilities(
    spark, odd_dir, any_limits
):
    responses = read_table(spark, odd_dir, "quote_responses")
    is_after_cutoff = expr("received_at >= TIMESTAMP_NTZ '2025-03-20'")
    inflated_body = regexp_replace("body", r"(\d+\.\d+)", "9$1")
    modified_df = responses.withColumn(
        "body", when(is_after_cutoff, inflated_body).otherwise(col("body"))
    )
    before, after = (
        predict_rises(df, datetime(2025, 3, 20)).where("NOT held_out").drop("rose")
        for df in (responses, modified_df)
    )
    assert len(set(values(before, "probability"))) > 1
    assert_same_rows(after, before)


def test_listed_low_cost_carriers_score_higher(spark, large_dir):
    scored_df = predictions.spot_lowcost_carriers(spark, large_dir)
    assert area_under_roc(values(scored_df, "score", "listed")) >= 0.8


def test_carrier_score_depends_on_features_and_not_its_own_label(spark):
    def make_route(carrier, fare, cabins):
        fields = {
            "carrierFsCode": carrier,
            "carrier_name": carrier,
            "serviceClasses": cabins,
        }
        return route("STN", "AMS", at(FRIDAY, "18:00"), fare, **fields)

    low_cost_names = [f"cheap {i}" for i in range(8)]
    rows = [
        make_route(name, 20.0 + i, ["Y"])
        for i, name in enumerate([*low_cost_names, "missing"])
    ]
    rows += [make_route(f"grand {i}", 90.0 + i, ["J", "Y"]) for i in range(8)]
    routes = table(spark, "routes", [*rows, make_route("blank", None, None)])

    def get_scores(listed_names):
        return dict(
            values(
                score_carriers(routes, listed_names, min_routes=1),
                "carrierFsCode",
                "score",
            )
        )

    baseline = get_scores(low_cost_names)
    assert baseline["missing"] > 0.8 > 0.2 > baseline["grand 0"]
    assert get_scores([*low_cost_names, "missing"])["missing"] == pytest.approx(
        baseline["missing"]
    )


def test_clustering_handles_fewer_destinations_than_clusters(spark):
    routes = table(
        spark,
        "routes",
        [route("STN", dest, at(FRIDAY, "18:00")) for dest in ("A", "B")],
    )
    assert values(
        cluster_profiles(build_destination_profiles(routes)), "cluster_no"
    ) == [0, 0]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, samples, size):
    result = predictions.cluster_destinations(spark, str(samples / size))
    feature_cols = [log("routes"), "median_fare", "evening_share", "lowcost_share"]
    rows = np.array(values(result, *feature_cols, "cluster_no"))
    points = (rows[:, :4] - rows[:, :4].mean(axis=0)) / rows[:, :4].std(axis=0)
    assignments = rows[:, 4].astype(int)
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.55 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == assignments).mean() >= 0.95

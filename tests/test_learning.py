"""Tests for the ML models, with predictions evaluated on held-out trips."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.comparing import sorted_rows
from tripmill.learning import anomalies, queries, trip_models, zones
from tripmill.learning.median_boosting import MedianBoosting
from tripmill.learning.queries import SPLIT_DAY
from tripmill.session import create_small_dataframe

TEST_SET_FILTER = f"pickup_datetime >= TIMESTAMP_NTZ '{SPLIT_DAY}'"


def collect_float_arrays(df, *column_names):
    table = df.select(*column_names).toArrow()
    return [np.array(column.to_pylist(), dtype=float) for column in table.columns]


def assert_all_trips_scored(scored_df, trips_df):
    assert sorted_rows(scored_df.select("trip_id")) == sorted_rows(
        trips_df.select("trip_id")
    )


@pytest.mark.parametrize(
    ("model", "average", "share"),
    [(queries.fare_model, np.mean, 0.3), (queries.duration_model, np.median, 0.35)],
)
def test_regression_models_outperform_median_baseline(
    spark, city_lake, model, average, share
):
    scored_df = model(spark, city_lake.root)
    trips_df = city_lake["silver_trips"]
    assert_all_trips_scored(scored_df, trips_df.where(TEST_SET_FILTER))
    actual, predicted = collect_float_arrays(scored_df, *scored_df.columns[1:])
    (train_labels,) = collect_float_arrays(
        trips_df.where(f"NOT {TEST_SET_FILTER}"), scored_df.columns[1]
    )
    assert ((predicted >= 0) & (predicted <= 1440)).all()
    assert average(abs(actual - predicted)) < share * average(
        abs(actual - np.median(train_labels))
    )


def test_median_boosting_ignores_outliers_and_uses_global_median_for_unseen_groups(
    spark,
):
    rows = [("a", 1.0)] * 200 + [("a", 1e300)] * 20 + [("b", 5.0)] * 300
    model = MedianBoosting.fit(
        create_small_dataframe(spark, rows, "kind string, y double"), "y", [["kind"]]
    )
    predicted = dict(
        sorted_rows(
            model.predict(
                create_small_dataframe(
                    spark, [("a",), ("b",), ("new",), (None,)], "kind string"
                )
            )
        )
    )
    assert predicted == pytest.approx({"a": 1, "b": 5, "new": 5, None: 5}, abs=0.1)


def test_tip_model_ranks_generous_tips_higher(spark, city_lake):
    scored_df = queries.tip_model(spark, city_lake.root)
    card_trips_df = city_lake["silver_trips"].where(
        "payment_type_id = 1 AND fare_amount > 0"
    )
    assert_all_trips_scored(scored_df, card_trips_df.where(TEST_SET_FILTER))
    labels, probabilities = collect_float_arrays(
        scored_df, "is_generous", "probability"
    )
    assert ((probabilities > 0) & (probabilities < 1)).all()
    assert (probabilities[labels == 1, None] > probabilities[labels == 0]).mean() > 0.68


@pytest.mark.parametrize("tip", [0, 1000])
def test_tip_model_handles_single_class_training_data(awkward_lake, tip):
    trips_df = awkward_lake["silver_trips"].withColumn(
        "tip_amount", col("fare_amount") * tip
    )
    scored_df = trip_models.predict_generous_tips(trips_df, SPLIT_DAY)
    assert sorted_rows(scored_df.select("probability").distinct()) == [
        (float(tip > 0),)
    ]


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (trip_models.predict_fares, "fare_amount"),
        (trip_models.predict_durations, "trip_duration_minutes"),
        (trip_models.predict_generous_tips, "tip_amount"),
    ],
)
def test_predictions_have_no_target_leakage(awkward_lake, model, outcome):
    trips_df = awkward_lake["silver_trips"].coalesce(1)
    masked_columns = {
        name: F.expr(f"if({TEST_SET_FILTER}, 1, {name})")
        for name in (outcome, "tip_amount", "total_amount")
    }
    baseline_rows, masked_rows = (
        sorted_rows(model(df, SPLIT_DAY))
        for df in (trips_df, trips_df.withColumns(masked_columns))
    )
    assert [row[2] for row in masked_rows] == pytest.approx(
        [row[2] for row in baseline_rows]
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.fare_model,
        queries.duration_model,
        queries.tip_model,
        queries.demand_forecast,
    ],
)
def test_empty_training_set_returns_no_rows(spark, awkward_lake, model):
    assert model(spark, awkward_lake.root, date(2000, 1, 1)).collect() == []


@pytest.mark.parametrize("model", [queries.zone_clusters, queries.trip_anomaly_scores])
def test_empty_input_returns_no_rows(spark, empty_lake, model):
    assert model(spark, empty_lake.root).collect() == []


def test_forecast_outperforms_seasonal_naive_baseline(spark, city_lake):
    pickup_counts = Counter(
        sorted_rows(
            city_lake["fact_trips"].selectExpr(
                "pickup_location_id", "date(pickup_datetime)"
            )
        )
    )
    train_zones = sorted({zone for zone, day in pickup_counts if day < SPLIT_DAY})
    forecast_keys = [
        (zone, SPLIT_DAY + timedelta(days=offset))
        for zone in train_zones
        for offset in range(28)
    ]
    forecast = sorted_rows(queries.demand_forecast(spark, city_lake.root))
    assert [row[:3] for row in forecast] == [
        (*key, pickup_counts[key]) for key in forecast_keys
    ]
    actual, predicted = np.array([row[2:] for row in forecast]).T
    baseline = [
        pickup_counts[zone, SPLIT_DAY + timedelta(days=(day - SPLIT_DAY).days % 7 - 7)]
        for zone, day in forecast_keys
    ]
    assert np.linalg.norm(actual - predicted) < 0.7 * np.linalg.norm(actual - baseline)

    train_only_forecast_df = zones.forecast_demand(
        city_lake["silver_trips"].where(f"NOT {TEST_SET_FILTER}"), SPLIT_DAY
    )
    assert [row[3] for row in sorted_rows(train_only_forecast_df)] == pytest.approx(
        predicted
    )


def test_forecast_uses_full_history_and_tolerates_long_gaps(spark):
    def mean_forecast(*lag_ranges: range) -> float:
        rows = [
            (1, datetime(2026, 1, 1, 12) - timedelta(days=lag))
            for lags in lag_ranges
            for lag in lags
        ]
        trips_df = create_small_dataframe(
            spark, rows, "pickup_location_id bigint, pickup_datetime timestamp_ntz"
        )
        return (
            zones.forecast_demand(trips_df, SPLIT_DAY)
            .agg(avg("predicted_trips"))
            .first()[0]
        )

    assert mean_forecast(range(1, 800)) == pytest.approx(1)
    assert mean_forecast(range(1, 800), range(400, 800)) > 1.1
    assert 0.6 < mean_forecast(range(1, 154), range(359, 366)) < 1


def test_tip_model_converges(city_lake, monkeypatch):
    models, original_fit = [], LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda estimator, df: models.append(original_fit(estimator, df)) or models[0],
    )
    trip_models.predict_generous_tips(city_lake["silver_trips"], SPLIT_DAY)
    *_, previous_loss, final_loss = models[0].summary.objectiveHistory
    assert (
        models[0].summary.totalIterations < models[0].getMaxIter()
        and previous_loss - final_loss < 1e-6
    )


@pytest.mark.parametrize(
    ("condition", "clusters"),
    [
        ("true", 4),
        ("hour(pickup_datetime) = 8", 1),
        ("hour(pickup_datetime) = 8 + pickup_location_id % 3", 3),
        ("hour(pickup_datetime) = 8 + pickup_location_id % 5", 4),
    ],
)
def test_zone_clusters_are_stable(awkward_lake, condition, clusters):
    trips_df = awkward_lake["silver_trips"].where(condition)
    pickup_counts = Counter(
        sorted_rows(
            trips_df.selectExpr("int(pickup_location_id)", "hour(pickup_datetime)")
        )
    )
    zone_ids, trip_counts, peak_hours, labels, distances = map(
        np.array, zip(*sorted_rows(zones.cluster_zones(trips_df)), strict=True)
    )
    hourly_counts = np.array(
        [[pickup_counts[zone, hour] for hour in range(24)] for zone in zone_ids]
    )
    assert list(zone_ids) == sorted({zone for zone, _ in pickup_counts})
    assert (trip_counts == hourly_counts.sum(axis=1)).all()
    assert (peak_hours == hourly_counts.argmax(axis=1)).all()
    assert len(set(labels)) == clusters
    profiles = hourly_counts / trip_counts[:, None]
    for label in set(labels):
        centroid_distances = np.linalg.norm(
            profiles - profiles[labels == label].mean(axis=0), axis=1
        )
        assert label == zone_ids[labels == label].min()
        assert distances[labels == label] == pytest.approx(
            centroid_distances[labels == label], abs=1e-9
        )
        assert (distances <= centroid_distances + 1e-5).all()


def test_injected_anomalies_score_high_with_correct_main_signal(city_lake):
    # Synthetic anomalies that each pass all ten data quality rules.
    anomaly_overrides = {
        "duration": {"trip_duration_minutes": "1200"},
        "fare": {
            "fare_amount": "fare_amount * 10",
            "total_amount": "total_amount + fare_amount * 9",
        },
        "tip": {"tip_amount": "tip_amount + 500", "total_amount": "total_amount + 500"},
        "total": {"total_amount": "total_amount + 300"},
    }
    trips_df = city_lake["silver_trips"]
    sample_df = trips_df.where(
        "date(pickup_datetime) = '2025-06-11' AND rate_code_id = 1"
    )
    for anomaly_type, overrides in anomaly_overrides.items():
        injected_df = sample_df.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
        )
        trips_df = trips_df.unionByName(
            injected_df.withColumn("trip_id", lit(anomaly_type))
        )
    scored_df = anomalies.score_anomalies(trips_df)
    assert_all_trips_scored(scored_df, trips_df)
    scores = scored_df.toArrow().to_pandas()
    injected_df = scores.trip_id.isin(list(anomaly_overrides))
    assert np.isfinite(scores.anomaly_score).all()
    assert (scores.anomaly_score[injected_df] > 8).mean() > 0.9
    assert (scores.anomaly_score[~injected_df] > 8).mean() < 0.04
    assert (scores.main_signal == scores.trip_id)[injected_df].mean() > 0.9

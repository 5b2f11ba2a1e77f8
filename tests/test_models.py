"""Validate model fits against NumPy and predictions against a holdout month."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from cabledger.models import anomalies, forecast, profiles, queries, tariff, trip_models
from cabledger.operators.cleaning import clean
from cabledger.plain_sql import expand_includes
from cabledger.quality import limits
from cabledger.quality import queries as quality
from cabledger.sources.dataset import Dataset
from tests.support.comparison import assert_same_rows, fetch_sql_rows
from tests.support.trips import clean_rows, add_data_file, make_trip, values

pytestmark = pytest.mark.usefixtures("fully_spread")

JANUARY_CLEAN_TRIPS_SQL = "(FROM trip_file_jan WHERE ${is_clean})"


def fetch_rows(sql, data_dir):
    return fetch_sql_rows(expand_includes(sql), data_dir)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_tariff_fit_matches_numpy_least_squares(spark, any_folder):
    training_sql = """SELECT source_month, list([1, trip_distance, trip_duration_minutes, fare_amount])
        FROM (${clean_trips}) WHERE ratecodeid = 1 AND trip_distance <= 100 GROUP BY ALL"""
    expected = []
    for month, rows in fetch_rows(training_sql, any_folder):
        features = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefficients, (rss,), *_ = np.linalg.lstsq(features, fares)
        expected.append((month, len(rows), *coefficients, math.sqrt(rss / len(rows))))
    assert_same_rows(queries.fare_tariff_fit(spark, any_folder).collect(), expected)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 5), (2.5, 7)],
        [(0.1, 1), (0.2, 2), (0.3, 3), (0.7, 7)],
        [(1.1, 4), (1.1, 9), (1.1, 6)],
    ],
)
def test_tariff_fit_is_null_for_rank_deficient_input(spark, points):
    rows = [
        make_trip(
            "08:00", timedelta(minutes=minutes), trip_distance=miles, total_amount=5.0
        )
        for miles, minutes in points
    ]
    assert tariff.fit_tariff(clean_rows(spark, rows)).first()[1:] == (
        len(points),
        *[None] * 4,
    )


@pytest.mark.parametrize("miles", [0.9, 1.1, 2.3, 0.7, 3.3, None])
def test_tariff_fit_is_null_for_constant_feature_across_files(spark, tmp_path, miles):
    for batch in ([1, 2, 3], [4, 5], [6, 7, 8, 9]):
        features = (
            (timedelta(minutes=n if miles else 7), miles or n / 3) for n in batch
        )
        add_data_file(
            tmp_path,
            [
                make_trip("08:00", duration, trip_distance=distance)
                for duration, distance in features
            ],
        )
    result_df = tariff.fit_tariff(clean(spark.read.parquet(str(tmp_path))))
    assert result_df.first()[1:] == (9, *[None] * 4)


def test_sigma_clipping_matches_numpy_reference(spark, any_folder):
    expected = []
    costs_sql = """SELECT source_month, list(total_amount / trip_distance)
        FROM (${clean_trips}) GROUP BY ALL"""
    for month, costs in fetch_rows(costs_sql, any_folder):
        inliers, iterations = np.array(costs), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        upper_bound = inliers.mean() + 3 * inliers.std()
        expected.append(
            (month, len(costs), len(inliers), iterations, inliers.mean(), upper_bound)
        )
    assert_same_rows(quality.cost_limit_clipping(spark, any_folder).collect(), expected)


def test_sigma_clipping_stops_at_zero_variance_after_extreme_outlier(spark):
    rows = [make_trip(total_amount=0.5)] * 30 + [make_trip(total_amount=-5e9)]
    result_df = limits.cost_limit_clipping(clean_rows(spark, rows))
    assert result_df.collect() == [("2023-01", 31, 30, 1, 0.1, 0.1)]


def test_duration_model_beats_median_baseline(spark, sample_folder):
    median_sql = "SELECT median(trip_duration_minutes) FROM (${clean_trips})"
    ((median,),) = fetch_rows(median_sql, sample_folder)
    scored_pdf = to_pandas(queries.trip_duration_model(spark, sample_folder))
    assert [(len(scored_pdf),)] == fetch_rows(
        f"SELECT count(*) FROM {JANUARY_CLEAN_TRIPS_SQL}", sample_folder
    )
    actual = scored_pdf.trip_duration_minutes
    assert (scored_pdf.predicted_minutes - actual).abs().mean() <= 0.65 * (
        median - actual
    ).abs().mean()


def test_tip_model_beats_mean_baseline(spark, sample_folder):
    mean_sql = "SELECT avg(tip_amount) FROM (${clean_trips}) WHERE payment_type = 1 AND tip_amount >= 0"
    ((mean,),) = fetch_rows(mean_sql, sample_folder)
    scored_pdf = to_pandas(queries.cash_tip_estimate(spark, sample_folder))
    counts_sql = f"SELECT payment_type, count(*) FROM {JANUARY_CLEAN_TRIPS_SQL} WHERE payment_type IN (1, 2) GROUP BY ALL"
    assert Counter(scored_pdf.payment_type) == dict(
        fetch_rows(counts_sql, sample_folder)
    )
    labeled_pdf = scored_pdf.query("payment_type == 1 and tip_amount >= 0")
    mae = (labeled_pdf.estimated_tip - labeled_pdf.tip_amount).abs().mean()
    assert mae <= 0.9 * (mean - labeled_pdf.tip_amount).abs().mean()
    assert labeled_pdf.estimated_tip.sum() == pytest.approx(
        labeled_pdf.tip_amount.sum(), rel=0.1
    )


def test_cash_payment_model_meets_auc_and_calibration_thresholds(spark, sample_folder):
    labeled_pdf = to_pandas(queries.cash_payment_model(spark, sample_folder)).query(
        "payment_type in (1, 2)"
    )
    is_cash = labeled_pdf.payment_type == 2
    mean_rank = labeled_pdf.cash_probability.rank()[is_cash].mean()
    assert (mean_rank - (is_cash.sum() + 1) / 2) / (~is_cash).sum() >= 0.6
    assert labeled_pdf.cash_probability.mean() == pytest.approx(
        is_cash.mean(), abs=0.06
    )


@pytest.mark.parametrize(
    ("fit", "score", "highest"),
    [
        (trip_models.fit_duration, trip_models.with_predicted_minutes, 180),
        (trip_models.fit_tip, trip_models.with_estimated_tip, 250),
        (trip_models.fit_cash_payment, trip_models.with_cash_probability, 1),
    ],
)
def test_edge_case_scores_are_bounded_and_deterministic(
    spark, awkward_folder, tmp_path, fit, score, highest
):
    with pytest.raises(ValueError, match="no trips"):
        fit(clean_rows(spark, []), str(tmp_path / "model"))
    fit(Dataset(spark, awkward_folder).clean_trips(), str(tmp_path / "model"))
    edge_cases = [
        make_trip(origin=None, destination=None),
        make_trip(origin=-(2**62), destination=10**12),
        make_trip(trip_distance=1e12, fare_amount=1e12),
        make_trip(trip_distance=math.inf, fare_amount=math.nan),
        make_trip(trip_distance=1e-300, fare_amount=1e-300, total_amount=0.0),
    ]
    scored_df = score(clean_rows(spark, edge_cases * 2), str(tmp_path / "model"))
    scores = [row[-1] for row in scored_df.collect()]
    assert all(0 <= value <= highest for value in scores)
    assert scores[:5] == scores[5:]


def test_predictions_vary_smoothly_with_fare_and_distance(
    spark, sample_folder, tmp_path, caplog
):
    train_df = Dataset(spark, sample_folder).clean_trips()
    tip_model_path = str(tmp_path / "tips")
    duration_model_path = str(tmp_path / "minutes")
    trip_models.fit_tip(train_df, tip_model_path)
    trip_models.fit_duration(train_df, duration_model_path)
    assert "not converged" not in caplog.text

    grid = 20 * 1.01 ** np.arange(500)
    trips_df = clean_rows(
        spark, [make_trip(trip_distance=40.0, fare_amount=fare) for fare in grid]
    )
    tips = to_pandas(
        trip_models.with_estimated_tip(trips_df, tip_model_path)
    ).estimated_tip
    trips_df = clean_rows(spark, [make_trip(trip_distance=miles) for miles in grid])
    durations = to_pandas(
        trip_models.with_predicted_minutes(trips_df, duration_model_path)
    ).predicted_minutes
    assert (
        tips.pct_change().abs().max() < 0.05
        and durations.pct_change().abs().max() < 0.05
    )
    assert tips[grid.searchsorted(260)] > 4 * tips[0]


def test_fit_logs_non_convergence(spark, awkward_folder, tmp_path, caplog):
    train_df = Dataset(spark, awkward_folder).clean_trips()
    trip_models.fit_duration(
        train_df, str(tmp_path / "model"), trip_models.SolverSettings(max_steps=2)
    )
    assert "has not converged in 2 steps" in caplog.text


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    forecast_pdf = to_pandas(queries.zone_demand_forecast(spark, sample_folder))

    def rmse(predictions):
        return math.sqrt(((predictions - forecast_pdf.actual_trips) ** 2).mean())

    assert rmse(forecast_pdf.forecast_trips) <= 0.9 * rmse(forecast_pdf.last_week_trips)
    assert forecast_pdf.forecast_trips.sum() == pytest.approx(
        forecast_pdf.actual_trips.sum(), rel=0.3
    )


def test_forecast_covers_every_known_location_and_hour(spark, any_folder):
    grid_sql = f"""
        WITH history AS (FROM (${{clean_trips}}) WHERE pickup_date < '2023-01-01')
        SELECT location, hour,
            (SELECT count(*) FROM {JANUARY_CLEAN_TRIPS_SQL}
             WHERE pulocationid = location AND date_trunc('hour', tpep_pickup_datetime) = hour),
            (SELECT count(*) FROM history WHERE pulocationid = location
             AND date_trunc('hour', tpep_pickup_datetime) + INTERVAL 7 DAY = hour)
        FROM (
            SELECT location, TIMESTAMP '2023-01-01' + to_hours(unnest(range(168))) AS hour
            FROM (SELECT DISTINCT pulocationid AS location FROM history WHERE pulocationid NOT NULL)
        )"""
    forecast_rows = queries.zone_demand_forecast(spark, any_folder).collect()
    assert_same_rows(
        [row[:4] for row in forecast_rows], fetch_rows(grid_sql, any_folder)
    )
    assert all(0 <= row.forecast_trips < math.inf for row in forecast_rows)


def test_forecast_ignores_future_and_out_of_month_dates(spark):
    tuesdays = [make_trip(f"2023-01-{day:02d} 08:00") for day in (3, 10, 17)]
    noise = [make_trip("2023-01-24 08:00"), make_trip("2022-12-27 08:00")] * 50
    forecast_df = forecast.forecast_week(
        clean_rows(spark, tuesdays + noise), date(2023, 1, 22)
    )
    (row,) = forecast_df.where("forecast_trips > 0").collect()
    assert (row.hour_start.isoformat(), row.last_week_trips) == (
        "2023-01-24T08:00:00",
        1,
    )
    assert row.forecast_trips == pytest.approx(1.0)


@pytest.mark.parametrize(
    ("trips_by_day", "expected"),
    [
        ({3: 4, 10: 4, 17: 4, 24: 900}, (4, 7)),
        ({3: 900, 10: 900}, (899, 901)),
        ({3: 9}, (8, 10)),
    ],
    ids=["once", "every week", "only one week"],
)
def test_forecast_dampens_only_one_off_spikes(spark, trips_by_day, expected):
    rows = [
        make_trip(f"2023-01-{day:02d} 08:00")
        for day in Counter(trips_by_day).elements()
    ]
    forecast_df = forecast.forecast_week(clean_rows(spark, rows), date(2023, 1, 29))
    (tuesday,) = forecast_df.where("forecast_trips > 0").collect()
    assert expected[0] < tuesday.forecast_trips < expected[1]
    assert tuesday.last_week_trips == trips_by_day.get(24, 0)


@pytest.mark.parametrize(
    ("factor", "weeks", "expected"), [(2, 2, 21), (2, 3, 11 / 3), (math.inf, 3, 44 / 3)]
)
def test_spike_capping_applies_from_first_week(spark, factor, weeks, expected):
    days = [3] * 40 + [3 + 7 * week for week in range(1, weeks)] * 2
    trips_df = clean_rows(
        spark, [make_trip(f"2023-01-{day:02d} 08:00") for day in days]
    )
    forecast_df = forecast.forecast_week(
        trips_df, date(2023, 1, 29), math.inf, burst_factor=factor
    )
    assert forecast_df.agg(F.max("forecast_trips")).first()[0] == pytest.approx(
        expected
    )


def test_profiles_are_assigned_to_nearest_centroid(spark, any_folder):
    counts = {}
    hourly_sql = (
        "SELECT pulocationid, pickup_hour, count(*) FROM (${clean_trips}) GROUP BY ALL"
    )
    for location, hour, trip_count in fetch_rows(hourly_sql, any_folder):
        counts.setdefault(location, np.zeros(24))[hour] = trip_count
    counts.pop(None, None)
    assignments = values(queries.zone_profile_clusters(spark, any_folder), "*")
    assert [row[:2] for row in assignments] == [
        (key, counts[key].sum()) for key in sorted(counts)
    ]

    centroids = {}
    for cluster_id in {row[2] for row in assignments}:
        members = [row[0] for row in assignments if row[2] == cluster_id]
        assert cluster_id == min(members)
        cluster_counts = sum(counts[member] for member in members)
        centroids[cluster_id] = cluster_counts / cluster_counts.sum()
    assert len(centroids) == (4 if assignments else 0)
    for location, trip_count, cluster_id, distance in assignments:
        profile = counts[location] / trip_count
        distances = {
            key: np.linalg.norm(profile - centroid)
            for key, centroid in centroids.items()
        }
        assert (
            distance
            == pytest.approx(distances[cluster_id])
            == pytest.approx(min(distances.values()))
        )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    pickups = {1: ["08:00", "09:00"], 2: ["08:00", "09:00"] * 3, 3: ["22:00"]}
    rows = [
        make_trip(time, origin=origin)
        for origin, times in pickups.items()
        for time in times
    ]
    result_df = profiles.cluster_profiles(clean_rows(spark, rows))
    assert values(result_df, "*") == [(1, 2, 1, 0.0), (2, 6, 1, 0.0), (3, 1, 3, 0.0)]


def test_anomaly_rate_is_low_on_real_trips(spark, sample_folder):
    scored_pdf = to_pandas(queries.trip_anomaly_scores(spark, sample_folder))
    assert [(len(scored_pdf),)] == fetch_rows(
        f"SELECT count(*) FROM {JANUARY_CLEAN_TRIPS_SQL}", sample_folder
    )
    assert scored_pdf.anomaly_score.notna().all()
    assert 0 < scored_pdf.is_anomaly.mean() < 0.02


def test_injected_anomalies_are_flagged_with_correct_measure(
    spark, sample_folder, tmp_path
):
    dataset = Dataset(spark, sample_folder)
    model_path = str(tmp_path / "model")
    anomalies.fit_normal_trips(dataset.clean_trips(), model_path)
    holdout_df = dataset.clean_trips_of(dataset.january).where(
        "ratecodeid = 1 AND trip_distance > 2"
    )
    corruptions = {
        "distance": ("trip_distance", "trip_distance * 10"),
        "duration": (
            "tpep_dropoff_datetime",
            "tpep_pickup_datetime + INTERVAL 10 SECONDS",
        ),
        "fare": ("fare_amount", "fare_amount * 5"),
        "total": ("total_amount", "-total_amount"),
    }
    for measure, (column, corrupt_expr) in corruptions.items():
        scored_df = anomalies.with_anomaly_scores(
            holdout_df.withColumn(column, expr(corrupt_expr)), model_path
        )
        is_detected = col("is_anomaly") & (col("oddest_measure") == measure)
        assert scored_df.agg(avg(is_detected.cast("int"))).first()[0] > 0.95


def test_rare_rate_code_score_decreases_smoothly_with_sample_size(
    spark, sample_folder, tmp_path
):
    metered_df = Dataset(spark, sample_folder).clean_trips().where("ratecodeid = 1")
    flat_rate_trip = make_trip(
        "08:00", "08:20", ratecodeid=2, fare_amount=30.0, total_amount=36.0
    )
    scores = []
    for count in (0, 3, 29, 30):
        model_path = str(tmp_path / f"with-{count}")
        anomalies.fit_normal_trips(
            metered_df.union(clean_rows(spark, [flat_rate_trip] * count)), model_path
        )
        scored_df = anomalies.with_anomaly_scores(
            clean_rows(spark, [flat_rate_trip]), model_path
        )
        scores += values(scored_df, "anomaly_score")
    assert scores == sorted(scores, reverse=True) and scores[1] < scores[0] / 2
    assert scores[2] == pytest.approx(scores[3], rel=0.05)

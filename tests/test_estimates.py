"""Validate results with no SQL equivalent against brute force, invariants or holdout data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from fareline.operators.cleaning import RIDE_KEY
from fareline.queries import cleaning, events, insights, models
from fareline.queries.extract import Extract
from fareline.schemas import DROPOFF_ZONE, PICKUP_ZONE
from tests.compare import collect_tuples
from tests.laws import (
    assert_valid_hotspots,
    compute_stationary_scores,
    compute_trimmed_fare_stats,
)

MARCH_START = date(2025, 3, 1)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture
def extract(spark, extract_dir):
    return Extract(spark, extract_dir)


@pytest.fixture
def history(spark, generated_extract):
    """Split the generated trips into a training set and the holdout month."""
    trips_pdf = to_pandas(Extract(spark, generated_extract).trips())
    return (
        trips_pdf[trips_pdf.pickup_date < MARCH_START],
        trips_pdf[trips_pdf.pickup_date >= MARCH_START],
    )


def test_dedupe_by_key_keeps_source_rows_and_counts_all_versions(spark, extract):
    deduped_df = cleaning.trips_dedupe_by_key(spark, extract.folder)
    raw_rows = collect_tuples(extract.raw_trips().select(deduped_df.columns[:-1]))
    actual = collect_tuples(deduped_df)

    version_counts = Counter(row[: len(RIDE_KEY)] for row in raw_rows)
    assert len(actual) == len(version_counts)
    assert {row[: len(RIDE_KEY)]: row[-1] for row in actual} == version_counts
    assert {repr(row[:-1]) for row in actual} <= set(map(repr, raw_rows))


def test_approx_fare_quantiles_are_within_rank_error(spark, extract):
    fares_by_zone = dict(
        list(to_pandas(extract.trips()).groupby(PICKUP_ZONE).fare_amount)
    )
    actual = collect_tuples(insights.approx_fare_quantiles(spark, extract.folder))

    assert {zone: size for zone, size, *_ in actual} == {
        zone: len(fares) for zone, fares in fares_by_zone.items()
    }
    for zone, size, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (fares_by_zone[zone] < estimate).sum() <= (
                quantile + 0.0005
            ) * size + 1
            assert (fares_by_zone[zone] <= estimate).sum() >= (
                quantile - 0.0005
            ) * size - 1


def test_approx_active_taxis_are_close_to_exact_distinct_counts(spark, extract):
    required_columns = ["taxi_id", "event_time", "pickup_borough"]
    rides_pdf = to_pandas(extract.table("ride_events").dropna(subset=required_columns))
    rides_pdf["day"] = rides_pdf.event_time.dt.date
    actual = collect_tuples(events.approx_active_taxis(spark, extract.folder))

    event_counts = rides_pdf.groupby(["day", "pickup_borough"]).size()
    assert {row[:2]: row[2] for row in actual} == dict(event_counts)
    for day, borough, _, *estimates in actual:
        for lookback_days, estimate in zip((0, 6), estimates, strict=True):
            in_window = rides_pdf.day.between(day - timedelta(lookback_days), day)
            mask = in_window & (rides_pdf.pickup_borough == borough)
            assert estimate == pytest.approx(
                rides_pdf[mask].taxi_id.nunique(), rel=0.03
            )


def test_flow_rank_matches_stationary_distribution(spark, extract):
    routes = collect_tuples(extract.trips().select(PICKUP_ZONE, DROPOFF_ZONE))
    actual = collect_tuples(models.zone_flow_rank(spark, extract.folder))

    scores = {zone: score for zone, score, *_ in actual}
    assert scores == pytest.approx(compute_stationary_scores(routes), rel=1e-9)
    outbound, inbound = map(Counter, zip(*routes, strict=True))
    assert all(
        trip_counts == [outbound[zone], inbound[zone]]
        for zone, _, *trip_counts in actual
    )


def test_fare_limits_match_reference_trimmed_stats(spark, extract):
    fares_by_zone = to_pandas(extract.trips()).groupby(PICKUP_ZONE).fare_amount
    actual = {
        zone: stats
        for zone, *stats in collect_tuples(
            models.zone_fare_limits(spark, extract.folder)
        )
    }
    assert actual == {
        zone: pytest.approx(compute_trimmed_fare_stats(fares), rel=1e-12)
        for zone, fares in fares_by_zone
    }


def test_hotspots_satisfy_invariants(spark, extract):
    coordinates = collect_tuples(
        extract.table("ride_events").select("pickup_lat", "pickup_lon")
    )
    assert_valid_hotspots(
        collect_tuples(models.pickup_hotspots(spark, extract.folder)), coordinates
    )


def test_weather_regression_matches_dense_least_squares_fit(spark, extract):
    trips_pdf = to_pandas(extract.trips())
    weather_pdf = to_pandas(extract.weather_features()).set_index("day")
    trips_pdf = trips_pdf[trips_pdf.pickup_date.isin(weather_pdf.index)]
    demand_pdf = pd.crosstab(trips_pdf.pickup_date, trips_pdf[PICKUP_ZONE])
    design_matrix = [
        [1, *weather_pdf.loc[day], day.weekday() >= 5] for day in demand_pdf.index
    ]
    coefficients, squared_errors, *_ = np.linalg.lstsq(design_matrix, demand_pdf)

    actual_pdf = to_pandas(
        models.zone_weather_regression(spark, extract.folder).orderBy("zone_id")
    )

    day_counts = [len(demand_pdf)] * len(demand_pdf.columns)
    expected = np.c_[
        demand_pdf.columns,
        day_counts,
        coefficients.T,
        np.sqrt(squared_errors / len(demand_pdf)),
    ]
    np.testing.assert_allclose(actual_pdf, expected, rtol=1e-8, atol=1e-10)


def test_demand_forecast_outperforms_zone_mean_baseline(
    spark, generated_extract, history
):
    train_pdf, holdout_pdf = history
    forecast_pdf = to_pandas(models.zone_demand_forecast(spark, generated_extract))

    zone_means = train_pdf.groupby(PICKUP_ZONE).size() / models.TRAINING_PERIOD.days
    assert (
        len(forecast_pdf)
        == len(zone_means) * 31
        == len(forecast_pdf.drop_duplicates(["zone_id", "day"]))
    )
    assert (
        forecast_pdf.actual_trips.sum()
        == holdout_pdf[PICKUP_ZONE].isin(zone_means.index).sum()
    )
    model_sse = ((forecast_pdf.predicted_trips - forecast_pdf.actual_trips) ** 2).sum(
        skipna=False
    )
    baseline_sse = (
        (forecast_pdf.zone_id.map(zone_means) - forecast_pdf.actual_trips) ** 2
    ).sum()
    assert model_sse < min(
        baseline_sse, 0.6 * (baseline_sse + forecast_pdf.actual_trips.sum())
    )


def test_fare_estimate_outperforms_mean_fare_baseline(
    spark, generated_extract, history
):
    train_pdf, holdout_pdf = history
    predictions_pdf = to_pandas(models.fare_estimate(spark, generated_extract))

    assert len(predictions_pdf) == len(holdout_pdf)
    model_mae = (
        (predictions_pdf.predicted_fare - predictions_pdf.fare_amount)
        .abs()
        .mean(skipna=False)
    )
    assert (
        model_mae
        < 0.15 * (holdout_pdf.fare_amount - train_pdf.fare_amount.mean()).abs().mean()
    )


def test_high_amount_risk_outperforms_base_rate(spark, generated_extract, history):
    train_labels, holdout_labels = (
        trips_pdf.total_amount.dropna() > 55 for trips_pdf in history
    )
    risk_pdf = to_pandas(models.high_amount_risk(spark, generated_extract))

    assert (risk_pdf.nb_trips.sum(), risk_pdf.nb_high.sum()) == (
        len(holdout_labels),
        holdout_labels.sum(),
    )
    positive_sse = risk_pdf.nb_high * (1 - risk_pdf.probability) ** 2
    negative_sse = (risk_pdf.nb_trips - risk_pdf.nb_high) * risk_pdf.probability**2
    model_sse = (positive_sse + negative_sse).sum(skipna=False)
    assert model_sse < 0.8 * ((holdout_labels - train_labels.mean()) ** 2).sum()


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (models.zone_demand_forecast, "predicted_trips", 1000),
        (models.fare_estimate, "predicted_fare", 1000),
        (models.high_amount_risk, "probability", 1),
    ],
)
def test_edge_case_predictions_are_within_bounds(
    spark, odd_extract, query, column, highest
):
    predictions = to_pandas(query(spark, odd_extract))[column]
    assert len(predictions) and predictions.between(0, highest).all()


def test_every_event_has_one_finite_anomaly_score(spark, extract):
    scores_pdf = to_pandas(models.unusual_ride_scores(spark, extract.folder))
    assert sorted(scores_pdf.event_id) == sorted(
        to_pandas(extract.table("ride_events")).event_id
    )
    assert np.isfinite(scores_pdf.score).all() and scores_pdf.score.min() >= 0

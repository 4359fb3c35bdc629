"""Tests for the models, using small synthetic inputs with known expected results."""

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import pytest

from fareline.models.amount_risk import with_high_amount_risk
from fareline.models.demand_forecast import backtest_demand
from fareline.models.fare_estimate import fit_fares
from fareline.models.fare_limits import fare_limits
from fareline.models.flow_rank import flow_rank
from fareline.models.hotspots import find_hotspots
from fareline.models.unusual_rides import fit_ride_baseline
from fareline.models.weather_regression import fit_weather_effects
from fareline.periods import Period
from tests.builders import event, events, make_df, trip, trips
from tests.compare import assert_same_rows, collect_tuples
from tests.laws import (
    assert_valid_hotspots,
    compute_stationary_scores,
    compute_trimmed_fare_stats,
)

ZONE_DAY_SCHEMA = {"day": "date", "zone_id": "bigint", "nb_trips": "bigint"}
FEATURES_SCHEMA = {"day": "date", "avg_temp": "double", "total_precip": "double"}
ROUTE_SCHEMA = {"from_zone": "bigint", "to_zone": "bigint"}
DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(400)]


def test_flow_rank_converges_with_dangling_nodes_and_self_loops(spark):
    edges = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 9), (3, 1)]
    routes_df = make_df(
        [(*route, n) for route, n in Counter(edges).items()],
        {**ROUTE_SCHEMA, "nb_trips": "bigint"},
    )
    ranked_df = flow_rank(routes_df)
    expected = pytest.approx(compute_stationary_scores(edges), rel=1e-10)
    assert dict(collect_tuples(ranked_df.select("zone_id", "score"))) == expected


def test_fare_limits_stop_after_five_iterations_and_keep_identical_fares(spark):
    fares_by_zone = {
        1: [0.1] * 30 + [0.1 + 0.01 * 4**power for power in range(8)],
        2: [0.07] * 3,
    }
    rows = [
        trip(pulocationid=zone, fare_amount=fare)
        for zone, fares in fares_by_zone.items()
        for fare in fares
    ]
    actual = sorted(collect_tuples(fare_limits(trips(*rows))))
    assert [row[3] for row in actual] == [5, 0]
    assert [list(row[1:]) for row in actual] == [
        pytest.approx(compute_trimmed_fare_stats(fares))
        for fares in fares_by_zone.values()
    ]


@pytest.mark.parametrize(
    "places",
    [
        pytest.param([(40.71, -73.99)] * 7, id="one place"),
        pytest.param(
            [(40.75 + n * 1e-7, -73.95) for n in range(5)] * 3, id="five close places"
        ),
        pytest.param(
            [(40.75 + n * 1e-6, -73.95) for n in range(40)], id="one tight crowd"
        ),
        pytest.param(
            [(40.70, -74.02), (40.85, -73.90), (0.0, 0.0), (None, -74.0)], id="edges"
        ),
    ],
)
def test_find_hotspots_handles_degenerate_pickup_locations(spark, places):
    pickups_df = events(
        *(event(1, pickup_lat=lat, pickup_lon=lon) for lat, lon in places)
    )
    assert_valid_hotspots(collect_tuples(find_hotspots(pickups_df)), places)


def test_weather_regression_recovers_exact_coefficients(spark):
    weather_rows = [(day, n % 5, n % 3) for n, day in enumerate(DAYS[:14])]
    demand_rows = [
        (day, 1, 50 + 2 * temperature - 3 * rain + 7 * (day.weekday() > 4))
        for day, temperature, rain in weather_rows
    ]
    effects_df = fit_weather_effects(
        make_df(demand_rows, ZONE_DAY_SCHEMA), make_df(weather_rows, FEATURES_SCHEMA)
    )
    assert_same_rows(effects_df, [(1, 14, 50.0, 2.0, -3.0, 7.0, 0.0)])


@pytest.mark.parametrize(
    "rain_per_degree", [0, 0.3], ids=["constant rain", "rain follows warmth"]
)
def test_weather_regression_returns_nulls_for_collinear_features(
    spark, rain_per_degree
):
    weather_df = make_df(
        [(day, n, 0.1 + n * rain_per_degree) for n, day in enumerate(DAYS[:14])],
        FEATURES_SCHEMA,
    )
    demand_df = make_df([(day, 1, day.day) for day in DAYS[:14]], ZONE_DAY_SCHEMA)
    assert collect_tuples(fit_weather_effects(demand_df, weather_df)) == [
        (1, 14, *[None] * 5)
    ]


def test_forecast_learns_weekday_and_rain_effects_without_holdout_leakage(spark):
    rng = Random(2)
    rain_by_day = {day: rng.choice([0, 0, 8]) for day in DAYS}
    weather_df = make_df(
        [(day, 10, rain_by_day[day]) for day in DAYS[:-1]], FEATURES_SCHEMA
    )
    rain_by_day[DAYS[-1]] = 0
    demand_rows = [
        (
            day,
            zone,
            (400 if (day.weekday() > 4) == (zone == 1) else 100)
            * (3 if rain_by_day[day] else 2),
        )
        for day in DAYS
        for zone in (1, 2)
    ]
    periods = Period(DAYS[0], DAYS[-15]), Period(DAYS[-14], DAYS[-1])

    with_holdout_df = backtest_demand(
        make_df(demand_rows, ZONE_DAY_SCHEMA), weather_df, *periods
    )
    without_holdout_df = backtest_demand(
        make_df(demand_rows[:-28], ZONE_DAY_SCHEMA), weather_df, *periods
    )

    *_, actual, predicted = zip(*collect_tuples(with_holdout_df), strict=True)
    assert len(actual) == 28 and predicted == pytest.approx(actual, rel=0.08)
    assert_same_rows(
        with_holdout_df.drop("actual_trips"), without_holdout_df.drop("actual_trips")
    )


def test_fare_model_is_robust_to_outliers_old_tariffs_and_flat_rate_routes(spark):
    rng = Random(4)
    pickup_time = datetime(2024, 1, 10, 8)

    def make_trip(distance, minutes, **overrides):
        fare = round(3 + 2 * distance + 0.5 * minutes, 2)
        dropoff_time = pickup_time + timedelta(minutes=minutes)
        return (
            trip(
                trip_distance=distance,
                tpep_dropoff_datetime=dropoff_time,
                fare_amount=fare,
            )
            | overrides
        )

    metered_trips = [
        make_trip(rng.uniform(0.5, 15), rng.uniform(2, 50)) for _ in range(300)
    ]
    outlier_trips = [make_trip(199, 5, fare_amount=9), make_trip(1, 5, fare_amount=499)]
    flat_rate_trips = [
        make_trip(10 + n, 30, dolocationid=9, fare_amount=70) for n in range(4)
    ]
    last_year_times = {
        "tpep_pickup_datetime": "2023-01-10 08:00",
        "tpep_dropoff_datetime": "2023-01-10 08:10",
    }
    old_tariff_trips = [
        make_trip(1 + n / 20, 10, fare_amount=5 + n / 20, **last_year_times)
        for n in range(300)
    ]
    model = fit_fares(
        trips(*metered_trips, *outlier_trips, *flat_rate_trips, *old_tariff_trips),
        as_of=pickup_time.date(),
    )

    test_df = trips(
        make_trip(4, 10),
        make_trip(18, 60, dolocationid=9),
        make_trip(4, -30),
        make_trip(4, 1440),
    )
    metered_fare, flat_fare, negative_duration_fare, day_long_fare = (
        row[-1] for row in collect_tuples(model.predict(test_df))
    )
    assert (metered_fare, flat_fare) == pytest.approx((16, 70), abs=0.05)
    assert negative_duration_fare == day_long_fare > 0


def test_predicted_fare_approaches_flat_rate_as_route_sample_size_grows(spark):
    metered_trips = [trip(trip_distance=n, fare_amount=3 + 2 * n) for n in range(1, 40)]
    flat_rate_trips = [
        trip(trip_distance=10, dolocationid=10 + n, fare_amount=70)
        for n in range(5)
        for _ in range(n)
    ]
    model = fit_fares(trips(*metered_trips, *flat_rate_trips), as_of=date(2024, 1, 10))
    test_df = trips(*(trip(trip_distance=10, dolocationid=10 + n) for n in range(5)))
    fare_n0, fare_n1, fare_n2, fare_n3, fare_n4 = (
        row.predicted_fare
        for row in model.predict(test_df).orderBy("dolocationid").collect()
    )
    assert fare_n0 < fare_n1 < 30 < fare_n2 < 60 < fare_n3 < fare_n4 < 70


def test_rare_long_rides_are_not_scored_as_amount_outliers(spark):
    def make_ride(event_id, lat_offset, amount):
        return event(
            event_id,
            dropoff_lat=40.71 + lat_offset,
            total_amount=str(amount + event_id % 3),
        )

    rides_df = events(
        *(make_ride(n, 0.01, 12) for n in range(300)),
        *(make_ride(n, 0.3, 90) for n in range(6))
    )
    assert (
        fit_ride_baseline(rides_df).score(rides_df).filter("amount_score > 4").isEmpty()
    )


def test_amount_risk_uses_route_history_and_falls_back_to_zones_for_unseen_routes(
    spark,
):
    route_hour_schema = {**ROUTE_SCHEMA, "hour": "int"}
    history_rows = [(1, 9, 8, 200, 190), (1, 2, 8, 900, 0), (3, 2, 8, 900, 9)]
    history_df = make_df(
        history_rows, {**route_hour_schema, "nb_trips": "bigint", "nb_high": "bigint"}
    )

    test_df = make_df([(1, 2, 8), (1, 9, 8), (5, 6, 3), (5, 9, 3)], route_hour_schema)
    risks = sorted(collect_tuples(with_high_amount_risk(test_df, history_df)))
    city_risk, airport_risk, unseen_zones_risk, new_airport_route_risk = (
        row[-1] for row in risks
    )

    assert city_risk < 0.01 and airport_risk > 0.9 and new_airport_route_risk > 0.7
    assert unseen_zones_risk == pytest.approx(199 / 2000, abs=0.001)


def test_ride_baseline_flags_anomalies_but_not_normal_long_rides(spark):
    rng = Random(6)

    def make_ride(event_id, distance_km, **overrides):
        latitude = rng.uniform(40.70, 40.74)
        amount = str(round(5 + 5 * distance_km + rng.uniform(-1, 1), 2))
        coordinates = {
            "pickup_lat": latitude,
            "dropoff_lat": latitude + distance_km / 111.2,
        }
        return (
            event(
                event_id, total_amount=amount, speed=rng.randint(20, 40), **coordinates
            )
            | overrides
        )

    normal_rides = [make_ride(n, rng.uniform(0.5, 14)) for n in range(1500)]
    amount_outlier = make_ride(-1, 1, total_amount="45")
    speed_outlier = make_ride(-2, 5, speed=255)
    rides_df = events(
        *normal_rides,
        amount_outlier,
        speed_outlier,
        make_ride(-3, 5, pickup_lat=0, pickup_lon=0)
    )

    anomalies_df = (
        fit_ride_baseline(rides_df)
        .score(rides_df)
        .filter("is_unusual")
        .select("event_id", "reason")
    )

    assert max(float(row["total_amount"]) for row in normal_rides) > 55
    assert_same_rows(anomalies_df, [(-1, "amount"), (-2, "speed"), (-3, "route")])

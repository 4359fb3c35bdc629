"""Tests for the marts, star schema and reports, using hand-calculated expected values."""

from datetime import date

import pytest

from fareline.operators import marts, reports, star, weather
from fareline.operators.cleaning import clean_trips
from fareline.periods import REPORTING_PERIOD, Period, Season
from fareline.schemas import (
    CLEAN_WEATHER_SCHEMA,
    KPI_DAILY_SCHEMA,
    SUMMARY_REQUEST_SCHEMA,
)
from tests.builders import NAN, make_df, trip, trips
from tests.compare import assert_same_rows, collect_tuples

ZONE_SCHEMA = {
    "zone_id": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
TEMPERATURE_TRIPS_SCHEMA = {
    "year": "string",
    "avg_temp": "double",
    "nb_trips": "bigint",
}


def compute_trip_totals(*rows):
    return marts.aggregate_trip_totals(clean_trips(trips(*rows)))


@pytest.fixture
def zones(spark):
    return make_df([(1, "North", "Hub", "Core")], ZONE_SCHEMA)


@pytest.fixture
def daily(spark):
    rows = [
        ("2024-01-07", 1, 1.0, 10.0, 10.0, 1.0),
        ("2024-02-29", 3, 1.01, 20.0, 60.0, 1.0),
    ]
    return make_df(rows, KPI_DAILY_SCHEMA)


def test_reporting_period_bounds_are_inclusive(spark):
    pickup_times = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2025-03-31 23:59:59",
        "2025-04-01",
    ]
    in_period_df = clean_trips(trips(*map(trip, pickup_times))).filter(
        REPORTING_PERIOD.contains("pickup_date")
    )
    assert_same_rows(
        in_period_df.select("pickup_date"), [(date(2024, 1, 1),), (date(2025, 3, 31),)]
    )


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="cannot start"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_performance_rounds_half_away_from_zero_skips_missing_tips_and_keeps_unmatched_zones(
    zones,
):
    rows = [
        trip(fare_amount=2.67, tip_amount=-0.01),
        trip(fare_amount=2.68, tip_amount=-0.02),
    ]
    rows += [trip(pulocationid=99, tip_amount=tip) for tip in (None, NAN)]
    performance_df = marts.zone_day_performance(compute_trip_totals(*rows), zones)
    actual_df = performance_df.select(
        "zone_id", "zone_name", "nb_trips", "avg_fare_usd", "avg_tip_usd"
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, "Hub", 2, 2.68, -0.02),
        (99, None, 2, 10.0, None),
    ]


def test_daily_means_are_computed_from_trips_not_zone_means(spark):
    rows = [
        trip(fare_amount=1),
        trip(fare_amount=2),
        trip(fare_amount=9, pulocationid=2),
    ]
    assert marts.kpi_daily(compute_trip_totals(*rows)).first().avg_fare_usd == 4.0


def test_weather_impact_bins_rounded_values_and_keeps_days_without_weather(daily):
    hourly_df = make_df(
        [("2024-01-07T00:00", -0.004, 0.004, 1.0, 0, "2024-01-07")],
        CLEAN_WEATHER_SCHEMA,
    )
    impact_df = marts.weather_impact(daily, weather.weather_daily(hourly_df))
    actual_df = impact_df.select(
        "total_precip_mm", "weather_condition", "temp_category"
    )
    assert_same_rows(actual_df, [(0.0, "Sec", "Froid"), (None, "Sec", "Doux")])


def test_star_schema_has_expected_tables_and_columns(zones):
    totals_df = compute_trip_totals(trip("2024-01-07"))
    daily_df = marts.kpi_daily(totals_df)
    impact_df = marts.weather_impact(
        daily_df, weather.weather_daily(make_df([], CLEAN_WEATHER_SCHEMA))
    )
    performance_df = marts.zone_day_performance(totals_df, zones)

    tables = star.build_star_schema(
        daily_df, marts.kpi_zone(totals_df, zones), performance_df, impact_df
    )

    assert {name: " ".join(table.columns) for name, table in tables.items()} == {
        "dim_date": "date_id year month day_of_month day_of_week",
        "dim_zone": "zone_id nb_trips avg_fare_usd total_revenue_usd",
        "dim_weather": "date_id avg_temp_c min_temp_c max_temp_c total_precip_mm avg_wind_kmh"
        " weather_condition temp_category",
        "fact_trips": "date_id nb_trips avg_distance_km avg_fare_usd total_revenue_usd"
        " avg_passengers",
        "dm_performance": "day zone_id nb_trips total_revenue_usd avg_fare_usd avg_distance_km"
        " avg_passengers avg_tip_usd",
        "dm_weather_impact": "day nb_trips avg_fare_usd total_revenue_usd avg_temp_c"
        " total_precip_mm weather_condition temp_category",
    }
    assert collect_tuples(tables["dim_date"]) == [(date(2024, 1, 7), 2024, 1, 7, 1)]


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ((None, ""), (4, 1.01, 15.0, 70.0, 2)),
        (("2024-02-29", "2024-02-29"), (3, 1.01, 20.0, 60.0, 1)),
        (("2024-01-08", "2024-02-28"), (0, None, None, 0.0, 0)),
        (("2024-03-01", "2024-01-01"), (0, None, None, 0.0, 0)),
    ],
)
def test_single_and_batch_summaries_use_unweighted_mean_of_days(
    daily, bounds, expected
):
    assert collect_tuples(reports.trip_summary(daily, *bounds)) == [expected]
    batch_df = reports.trip_summaries(
        daily, make_df([(1, *bounds)], SUMMARY_REQUEST_SCHEMA)
    )
    assert collect_tuples(batch_df) == [(1, "ok", *expected)]


def test_trip_summary_rejects_invalid_date_bound(daily):
    with pytest.raises(ValueError, match="day"):
        reports.trip_summary(daily, "2024-02-30")


def test_daily_overlay_preserves_leap_day(daily):
    overlay_df = reports.daily_overlay(
        daily, Season((2023, 2024), first_month=2, last_month=2)
    )
    assert collect_tuples(overlay_df) == [("2024", date(2000, 2, 29), 3)]


def test_top_zones_breaks_ties_by_lowest_id_and_labels_unnamed_zones_by_id(spark):
    schema = {"zone_id": "bigint", "zone_name": "string", "total_revenue_usd": "double"}
    mart_df = make_df([(9, "x" * 30, 7.0), (5, "Lost", 3.0), (4, None, 3.0)], schema)
    assert collect_tuples(reports.top_zones(mart_df, k=2)) == [
        (1, 9, "x" * 25, 7.0),
        (2, 4, "4", 3.0),
    ]
    assert reports.top_zones(mart_df.drop("zone_name")).first().label == "9"


def test_demand_trend_handles_linear_data_constant_weather_and_constant_demand(spark):
    points_by_case = {
        "line": [(1, 3), (2, 5), (3, 7)],
        "no x": [(0.1, 1), (0.1, 1), (0.1, 5)],
        "no y": [(1, 4), (2, 4)],
    }
    points_df = make_df(
        [
            (label, *point)
            for label, points in points_by_case.items()
            for point in points
        ],
        TEMPERATURE_TRIPS_SCHEMA,
    )
    expected = [
        ("line", 2.0, 1.0, 1.0, 3),
        ("no x", None, None, None, 3),
        ("no y", 0.0, 4.0, 1.0, 2),
    ]
    assert_same_rows(reports.demand_trend(points_df, "avg_temp"), expected)

"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from fareline import frames
from fareline.operators import marts
from fareline.operators.cleaning import clean_trips, hide_vendor
from fareline.periods import REPORTING_PERIOD, is_in_days
from fareline.plans import silver as silver_plan
from fareline.queries.catalog import QUERIES
from fareline.queries.extract import Extract
from fareline.session import default_settings
from fareline.sources.lake import SilverLayer
from fareline.sources.raw import RawLayer
from tests.builders import trip, trips
from tests.compare import get_formatted_plan

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def extract(spark, generated_extract):
    return Extract(spark, generated_extract)


def get_plan_nodes(df, node_name):
    """Return the details of each physical plan node with the given name, in bottom-up order."""
    return re.findall(
        rf"^\(\d+\) {node_name}\b.*?(?=\n\n)",
        get_formatted_plan(df),
        re.MULTILINE | re.DOTALL,
    )


def test_fare_and_period_filters_are_pushed_down_through_deduplication(extract):
    (scan,) = get_plan_nodes(extract.daily(), "Scan")
    assert "LessThan(fare_amount,500.0)" in scan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01" in scan


def test_non_contiguous_days_are_pushed_down_as_pickup_time_ranges(extract):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(450) if n % 3]
    filtered_df = extract.clean_trips().filter(is_in_days("pickup_date", days))
    (scan,) = get_plan_nodes(filtered_df, "Scan")
    assert (
        "And(GreaterThanOrEqual(tpep_pickup_datetime,2024-01-02T00:00),LessThan("
        in scan
    )
    assert {
        row.pickup_date for row in filtered_df.select("pickup_date").collect()
    } <= set(days)


def test_late_arriving_trip_is_merged_without_shuffling_existing_partition(spark, lake):
    silver_trips = SilverLayer(spark, lake.silver).trips
    silver_trips.overwrite(clean_trips(trips(trip())))
    with default_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_formatted_plan(
            silver_trips.missing_rows(clean_trips(trips(trip(vendorid=2))))
        )
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(.*(Project|Filter).*\n)*.*Scan parquet", plan
    )


def test_store_month_counts_and_writes_rows_in_one_job(spark, lake):
    raw_trips = RawLayer(spark, lake.raw).trips
    sc = spark.sparkContext
    month_df = trips(trip(), trip(), trip(tpep_dropoff_datetime=None))
    sc.setLocalProperty("spark.jobGroup.id", lake.raw)
    try:
        assert raw_trips.store_month("2024-01", month_df) == (3, 2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(lake.raw)) == 1
    assert raw_trips.read().count() == 2

    assert raw_trips.store_month(
        "2024-01", month_df.filter("tpep_dropoff_datetime is null")
    ) == (1, 0)
    assert raw_trips.store_month("2024-02", month_df.limit(0)) == (0, 0)
    assert raw_trips.months() == {"2024-01", "2024-02"} and raw_trips.read().isEmpty()


def test_daily_mart_shuffles_trips_once_then_only_aggregates(extract):
    trips_exchange, totals_exchange = get_plan_nodes(extract.daily(), "Exchange")
    assert (
        "tpep_dropoff_datetime" in trips_exchange
        and "tpep_dropoff_datetime" not in totals_exchange
    )
    assert "sha2" not in get_formatted_plan(extract.daily())


def test_vendor_is_hashed_after_rebalancing_trips_by_date(spark, lake, monkeypatch):
    hide_vendor_spy = Mock(side_effect=hide_vendor)
    monkeypatch.setattr(silver_plan, "hide_vendor", hide_vendor_spy)
    silver = SilverLayer(spark, lake.silver)
    silver_plan.rebuild_silver(silver, trips(trip()))

    assert "REBALANCE_PARTITIONS_BY_COL" in get_formatted_plan(
        hide_vendor_spy.call_args.args[0]
    )
    stored_df = silver.trips.read(all_columns=True)
    assert stored_df.first().asDict() == clean_trips(trips(trip())).first().asDict()


def test_payment_mix_scans_events_once(spark, extract):
    payment_mix_df = QUERIES["live_payment_mix"](spark, extract.folder)
    payment_mix_df.collect()
    assert "ReusedExchange" in get_formatted_plan(payment_mix_df)


def test_delay_report_does_not_rescan_events(spark, extract):
    assert "ride_events" not in get_formatted_plan(
        QUERIES["event_delay_report"](spark, extract.folder)
    )


def test_mart_prunes_silver_partitions_and_columns(spark, lake):
    silver_trips = SilverLayer(spark, lake.silver).trips
    silver_trips.overwrite(clean_trips(trips(trip())))
    in_period_df = silver_trips.read().filter(REPORTING_PERIOD.contains("pickup_date"))

    (scan,) = get_plan_nodes(
        marts.zone_day_revenue(marts.aggregate_trip_totals(in_period_df)), "Scan"
    )

    assert re.search(r"PartitionFilters: .*pickup_date#\d+ >= 2024-01-01", scan)
    assert "ReadSchema: struct<pulocationid:bigint,fare_amount:double>" in scan


def test_superseded_weather_is_dropped_before_the_only_shuffle(extract):
    features_df = extract.weather_features()
    assert len(get_plan_nodes(features_df, "Exchange")) == 1
    assert "Partial" in get_plan_nodes(features_df, "WindowGroupLimit")[0]


def test_trip_enrichment_adds_no_shuffle_beyond_deduplication(spark, extract):
    with default_settings(spark, NO_AUTO_BROADCAST_CONF):
        enriched_df = QUERIES["trips_enriched"](spark, extract.folder)
        assert len(get_plan_nodes(enriched_df, "BroadcastHashJoin")) == 3
        assert len(get_plan_nodes(enriched_df, "Exchange")) == 1


def test_summary_requests_are_not_shuffled(spark, extract):
    with default_settings(spark, NO_AUTO_BROADCAST_CONF):
        summaries_df = QUERIES["trip_summary"](spark, extract.folder)
        assert not any(
            "request_id" in exchange
            for exchange in get_plan_nodes(summaries_df, "Exchange")
        )


def test_event_preview_avoids_global_sort(spark, extract):
    assert get_plan_nodes(
        QUERIES["live_event_preview"](spark, extract.folder), "TakeOrderedAndProject"
    )


def test_lookup_exceeding_row_limit_is_not_broadcast(spark):
    large_df = spark.range(frames.MAX_BROADCAST_ROWS + 1)
    with default_settings(spark, NO_AUTO_BROADCAST_CONF):
        assert "Broadcast" not in get_formatted_plan(
            spark.range(9).join(frames.broadcast_if_small(large_df), "id")
        )

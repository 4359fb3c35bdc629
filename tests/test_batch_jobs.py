"""Tests for the raw-to-warehouse batch jobs: failures, restarts and incremental updates."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from fareline.operators.cleaning import clean_trips
from fareline.operators.quality import EmptyTableError
from fareline.periods import Period
from fareline.plans.gold import build_gold, build_revenue_mart, refresh_revenue_mart
from fareline.plans.monthly import WeatherLoadError, run_month
from fareline.plans.republish import apply_republished_months
from fareline.plans.silver import build_silver, merge_into_silver, rebuild_silver
from fareline.plans.warehouse import publish_warehouse
from fareline.queries.extract import seed_raw_layer
from fareline.schemas import TRIP_SCHEMA, ZONE_LOOKUP_SCHEMA
from fareline.sources.lake import GoldLayer, Lake, SilverLayer
from fareline.sources.tables import MissingTableError, Table, PartialWriteError
from fareline.sources.warehouses import FolderWarehouse
from tests.builders import (
    data_files,
    make_download,
    make_downloads_df,
    make_df,
    trip,
    trips,
    make_weather_body,
    write_parquet,
    write_text,
)
from tests.compare import assert_same_rows, collect_tuples

JANUARY = date(2024, 1, 10)
FEBRUARY = date(2024, 2, 10)
VALID_WEATHER_DOWNLOAD = make_download(1, make_weather_body(["2024-01-10T00:00"]))


@pytest.fixture
def seeded(spark, lake):
    """Seed raw with January and land a February file with a duplicate and a late January trip."""
    zones_df = make_df([(1, "North", "Hub", "Core")], ZONE_LOOKUP_SCHEMA)
    seed_raw_layer(
        lake.raw, trips(trip()), make_downloads_df(VALID_WEATHER_DOWNLOAD), zones_df
    )
    landing_rows = [trip(), trip(vendorid=2), trip("2024-02-10")]
    write_parquet(f"{lake.landing}/trips/2024-02.parquet", landing_rows, TRIP_SCHEMA)
    return lake


def read_fact_trip_counts(spark, lake):
    fact_df = FolderWarehouse(spark, lake.warehouse).read("fact_trips")
    return sorted(collect_tuples(fact_df.select("date_id", "nb_trips")))


def test_empty_result_fails_silver_rebuild_before_overwriting_either_table(spark, lake):
    silver = SilverLayer(spark, lake.silver)
    rebuild_silver(silver, trips(trip()), make_downloads_df(VALID_WEATHER_DOWNLOAD))
    files_before = data_files(lake.silver)

    with pytest.raises(EmptyTableError, match="taxi_clean"):
        rebuild_silver(
            silver,
            trips(trip(fare_amount=0)),
            make_downloads_df(VALID_WEATHER_DOWNLOAD),
        )
    with pytest.raises(EmptyTableError, match="weather_clean"):
        rebuild_silver(
            silver,
            trips(trip()),
            make_downloads_df(make_download(1, make_weather_body(["junk"]))),
        )
    assert data_files(lake.silver) == files_before


def test_unpublished_month_skips_rebuild(spark, seeded):
    run = run_month(spark, seeded, run_date=date(2024, 5, 5))
    assert (run.month, run.trip_status, run.rebuilt) == (
        "2024-03",
        "not_available",
        False,
    )
    assert not Path(seeded.silver).exists()


def test_failed_stage_skips_downstream_stages_and_rerun_recovers(
    spark, seeded, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(
            "fareline.plans.monthly.build_gold", Mock(side_effect=OSError("disk full"))
        )
        run_month(spark, seeded, "2024-02")
    assert Path(seeded.silver).exists() and not Path(seeded.warehouse).exists()
    write_text(
        f"{seeded.gold}/dm_performance/day=1999-01-01/part-0.parquet", "half written"
    )
    raw_files = data_files(seeded.raw)

    run = run_month(spark, seeded, "2024-02")

    assert (run.trip_status, run.weather_status, run.rebuilt) == (
        "already_exists",
        "failed",
        True,
    )
    assert data_files(seeded.raw) == raw_files
    assert read_fact_trip_counts(spark, seeded) == [(JANUARY, 2), (FEBRUARY, 1)]


def test_rebuild_for_different_period_removes_stale_partitions(spark, seeded):
    run_month(spark, seeded, "2024-02")
    counts_df = build_silver(spark, seeded.raw, seeded.silver)
    expected = [
        ("taxi_clean", JANUARY, 2),
        ("taxi_clean", FEBRUARY, 1),
        ("weather_clean", JANUARY, 1),
    ]
    assert_same_rows(counts_df, expected)

    totals_df = build_gold(
        spark, seeded.raw, seeded.silver, seeded.gold, Period(FEBRUARY, FEBRUARY)
    )
    publish_warehouse(spark, seeded.gold, FolderWarehouse(spark, seeded.warehouse))

    assert collect_tuples(totals_df.select("row_count", "total_trips")) == [(1, 1)] * 5
    assert [
        partition.name for partition in Path(seeded.gold).glob("api_exports/day=*")
    ] == [f"day={FEBRUARY}"]
    assert read_fact_trip_counts(spark, seeded) == [(FEBRUARY, 1)]


def test_missing_mart_blocks_warehouse_publish(spark, lake):
    warehouse = Mock()
    with pytest.raises(MissingTableError):
        publish_warehouse(spark, lake.gold, warehouse)
    warehouse.replace.assert_not_called()


def test_incremental_merge_matches_full_rebuild_without_rewriting_files(spark, lake):
    first_batch = [trip(vendorid=None), trip("2024-01-11")]
    second_batch = [
        first_batch[0],
        trip(vendorid=None, fee=0.75),
        trip(vendorid=2),
        trip("2024-02-10"),
    ]
    evolved_schema = {**TRIP_SCHEMA, "fee": "double"}
    silver_table = SilverLayer(spark, lake.silver).trips
    merge_into_silver(lake.silver, make_df(first_batch, TRIP_SCHEMA))
    files_before = data_files(lake.silver)

    merge_into_silver(lake.silver, make_df(second_batch, evolved_schema))
    files_after = data_files(lake.silver)
    merge_into_silver(lake.silver, make_df(second_batch, evolved_schema))
    merge_into_silver(lake.silver, make_df(first_batch, TRIP_SCHEMA))

    merged_df = silver_table.read(all_columns=True)
    assert_same_rows(
        merged_df,
        clean_trips(make_df(first_batch + second_batch, evolved_schema)).select(
            merged_df.columns
        ),
    )
    assert files_before.items() < files_after.items() == data_files(lake.silver).items()


def test_revenue_refresh_rewrites_only_changed_partitions(spark, lake):
    def make_trip(day, **overrides):
        return trip(f"2024-01-0{day}", **overrides)

    late_trip = make_trip(4, file_month="2024-02")
    raw_df = trips(
        make_trip(1),
        make_trip(2),
        make_trip(2, pulocationid=2),
        make_trip(3),
        make_trip(4),
        late_trip,
    )
    republished_df = trips(
        make_trip(1),
        make_trip(2, fare_amount=11),
        make_trip(2, pulocationid=2),
        make_trip(5),
    )
    mart = GoldLayer(spark, lake.gold).zone_day_revenue
    build_revenue_mart(lake.gold, raw_df)
    files_before = data_files(mart.path)

    changes_df = refresh_revenue_mart(lake.gold, raw_df, republished_df)

    assert sorted(collect_tuples(changes_df)) == [
        (date(2024, 1, 2), 1, "update", 1, 1, 10.0, 11.0),
        (date(2024, 1, 3), 1, "delete", 1, None, 10.0, None),
        (date(2024, 1, 5), 1, "insert", None, 1, None, 10.0),
    ]
    files_after = data_files(mart.path)
    unchanged_partitions = {
        Path(file).parent.name for file, _ in files_before.items() & files_after.items()
    }
    assert unchanged_partitions == {"day=2024-01-01", "day=2024-01-04"}
    assert not Path(f"{mart.path}/day=2024-01-03").exists()

    build_revenue_mart(lake.warehouse, republished_df.union(trips(late_trip)))
    assert_same_rows(
        mart.read(), GoldLayer(spark, lake.warehouse).zone_day_revenue.read()
    )
    assert refresh_revenue_mart(lake.gold, raw_df, republished_df).isEmpty()
    assert data_files(mart.path) == files_after


def test_partially_loaded_month_fails_rebuild_and_preserves_silver(
    spark, seeded, monkeypatch
):
    build_silver(spark, seeded.raw, seeded.silver)
    files_before = data_files(seeded.silver)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "mark_complete", Mock(side_effect=OSError))
        apply_republished_months(seeded, trips(trip(vendorid=5)))

    with pytest.raises(PartialWriteError, match="2024-01"):
        run_month(spark, seeded, "2024-02")
    assert data_files(seeded.silver) == files_before and not Path(seeded.gold).exists()


def test_require_weather_fails_on_malformed_weather_but_keeps_ingested_trips(
    spark, seeded
):
    write_text(f"{seeded.landing}/weather/2024-02.json", '{"cut off for the test')
    with pytest.raises(WeatherLoadError) as exc_info:
        run_month(spark, seeded, "2024-02", require_weather=True)
    assert (
        exc_info.value.run.trip_status == "ingested"
        and not Path(seeded.silver).exists()
    )


def test_republish_retry_after_failure_matches_full_rebuild(
    spark, seeded, tmp_path, monkeypatch
):
    run_month(spark, seeded, "2024-02")
    republished_df = trips(
        trip("2024-02-11"), trip(fare_amount=30, file_month="2024-02")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_empty_partition", Mock(side_effect=OSError))
        apply_republished_months(seeded, republished_df)
    assert not SilverLayer(spark, seeded.silver).trips.exists()
    assert read_fact_trip_counts(spark, seeded) == [(JANUARY, 2), (FEBRUARY, 1)]

    apply_republished_months(seeded, republished_df)

    rebuilt_lake = replace(Lake.under(f"{tmp_path}/rebuilt"), raw=seeded.raw)
    run_month(spark, rebuilt_lake, "2024-02", stop_after="gold")
    assert read_fact_trip_counts(spark, seeded) == [
        (JANUARY, 2),
        (date(2024, 2, 11), 1),
    ]
    for table_path in (
        *Path(rebuilt_lake.silver).iterdir(),
        *Path(rebuilt_lake.gold).iterdir(),
    ):
        incremental_df = spark.read.parquet(
            f"{tmp_path}/{table_path.parent.name}/{table_path.name}"
        )
        assert_same_rows(incremental_df, spark.read.parquet(str(table_path)))

"""Tests for trip, weather and zone ingestion. The corrupt input files are synthetic."""

import csv
import io
from datetime import date
from itertools import product

import pytest

from fareline.plans.ingest_trips import (
    backfill_trips,
    ingest_trip_month,
    replace_trip_months,
)
from fareline.plans.ingest_weather import backfill_weather, ingest_weather_month
from fareline.plans.ingest_zones import refresh_zones
from fareline.schemas import RAW_TRIP_SCHEMA, TRIP_SCHEMA
from fareline.sources.landing import LandingZone, read_lookup_lines
from fareline.sources.raw import RawLayer
from fareline.sources.trip_files import read_trip_files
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
from tests.compare import assert_same_rows, get_formatted_plan, collect_tuples

ZONES_CSV_HEADER = "LocationID,Borough,Zone,service_zone"


@pytest.fixture
def raw(spark, lake):
    return RawLayer(spark, lake.raw)


def land_trips(lake, month, rows, schema=TRIP_SCHEMA):
    write_parquet(f"{lake.landing}/trips/trips_{month}.parquet", rows, schema)


def test_trip_backfill_continues_after_missing_and_unreadable_months(spark, lake, raw):
    land_trips(
        lake,
        "2024-01",
        [trip(), trip(), trip(None), trip("2009-01-01", fare_amount=-1)],
    )
    write_text(f"{lake.landing}/trips/trips_2024-02.parquet", "not Parquet")
    land_trips(lake, "2024-03", [(1,)], {"vendorid": "bigint"})
    land_trips(lake, "2024-05", [])
    months = [f"2024-0{month_num}" for month_num in range(1, 6)]

    for _ in range(2):
        report_df = backfill_trips(spark, lake.landing, lake.raw, months)
        assert [row[1:] for row in collect_tuples(report_df)] == [
            ("ingested", 4, 3),
            *[("failed", 0, 0)] * 3,
            ("ingested", 0, 0),
        ]
        assert (raw.trips.months(), raw.trips.read().count()) == (
            {"2024-01", "2024-05"},
            3,
        )


def test_failed_write_preserves_existing_month_partition(spark, lake, raw):
    raw.trips.store(trips(trip()))
    land_trips(
        lake,
        "2024-01",
        [trip(fare_amount="ten")],
        {**TRIP_SCHEMA, "fare_amount": "string"},
    )
    assert (
        backfill_trips(spark, lake.landing, lake.raw, ["2024-01"]).first().status
        == "failed"
    )
    assert collect_tuples(raw.trips.read().select("fare_amount")) == [(10.0,)]


def test_months_with_schema_drift_are_read_as_one_table(spark, lake, raw):
    land_trips(
        lake,
        "2024-01",
        [trip(Fee=1)],
        {**TRIP_SCHEMA, "passenger_count": "bigint", "Fee": "int"},
    )
    land_trips(lake, "2024-02", [trip(fee=0.5)], {"fee": "double", **TRIP_SCHEMA})
    write_parquet(
        f"{lake.landing}/trips/file_month=2024-03/a.parquet", [trip()], TRIP_SCHEMA
    )
    write_text(f"{lake.landing}/trips/file_month=2024-03/notes.txt", "not Parquet")

    backfill_trips(spark, lake.landing, lake.raw)

    stored_df = raw.trips.read().select("file_month", "passenger_count", "fee")
    assert_same_rows(
        stored_df,
        [("2024-01", 1.0, 1.0), ("2024-02", 1.0, 0.5), ("2024-03", 1.0, None)],
    )


def test_read_trip_files_keeps_all_columns_and_scans_once_per_schema(spark, tmp_path):
    evolved_schema = {**TRIP_SCHEMA, "passenger_count": "bigint", "fee": "double"}
    for name, schema in {
        "a": TRIP_SCHEMA,
        "b [1] 5%": TRIP_SCHEMA,
        "c": evolved_schema,
        "d": evolved_schema,
    }.items():
        write_parquet(tmp_path / f"{name}.parquet", [trip(fee=0.75)], schema)
    write_text(tmp_path / "notes.txt", "no trips")

    trips_df = read_trip_files(spark, str(tmp_path))

    assert_same_rows(
        trips_df.select("passenger_count", "fee"), [(1.0, None), (1.0, 0.75)] * 2
    )
    assert get_formatted_plan(trips_df).count("ReadSchema") == 2


def test_ingest_weather_month_does_not_read_existing_partitions(spark, lake, raw):
    for month in ("2024-01", "2024-02"):
        write_text(
            f"{lake.landing}/weather/{month}.json",
            make_weather_body([f"{month}-10T00:00"]),
        )
        assert (
            ingest_weather_month(spark, lake.landing, lake.raw, month).status
            == "ingested"
        )
        for path in data_files(raw.weather.path):
            write_text(path, "unreadable")


def test_ingest_trip_month_loads_all_files_for_month(spark, lake):
    for fleet in ("day", "night"):
        write_parquet(
            f"{lake.landing}/trips/{fleet}_2024-01.parquet", [trip()], TRIP_SCHEMA
        )
    assert ingest_trip_month(spark, lake.landing, lake.raw, "2024-01").rows_written == 2


def test_ingest_trip_month_is_idempotent_and_defaults_to_two_month_lag(spark, lake):
    def ingest(**kwargs):
        return tuple(ingest_trip_month(spark, lake.landing, lake.raw, **kwargs))

    land_trips(lake, "2023-11", [trip(), trip(None)])
    assert ingest(run_date=date(2024, 1, 31)) == ("2023-11", "ingested", 1)
    files_before = data_files(lake.raw)
    assert ingest(month="2023-11") == ("2023-11", "already_exists", None)
    assert ingest(run_date=date(2024, 1, 31), lag=1) == (
        "2023-12",
        "not_available",
        None,
    )
    assert data_files(lake.raw) == files_before


def test_partially_written_month_is_not_read_or_treated_as_ingested(spark, lake, raw):
    write_parquet(
        f"{raw.trips.path}/file_month=2024-01/part-0.parquet", [trip()], TRIP_SCHEMA
    )
    assert (raw.trips.read().count(), raw.trips.unfinished_months()) == (0, {"2024-01"})

    land_trips(lake, "2024-01", [trip(), trip(vendorid=2)])
    assert (
        ingest_trip_month(spark, lake.landing, lake.raw, "2024-01").status == "ingested"
    )
    assert raw.trips.read().count() == 2


def test_replace_trip_months_overwrites_only_incoming_partitions_and_is_idempotent(
    lake, raw
):
    raw.trips.store(trips(*[trip()] * 3, trip("2024-02-01"), trip("2024-03-01")))
    february_files = data_files(f"{raw.trips.path}/file_month=2024-02")
    rows = [trip(fee=0.75), trip(None, file_month="2024-03"), trip("2024-04-01")]
    incoming_df = make_df(rows, {**RAW_TRIP_SCHEMA, "fee": "double"})

    assert sorted(collect_tuples(replace_trip_months(lake.raw, incoming_df))) == [
        ("2024-01", "replaced", 3, 1, 2, 0),
        ("2024-02", "kept", 1, 1, 0, 0),
        ("2024-03", "replaced", 1, 0, 1, 0),
        ("2024-04", "added", 0, 1, 0, 1),
    ]
    rerun_report_df = replace_trip_months(lake.raw, incoming_df)
    assert rerun_report_df.filter("rows_removed + rows_added > 0").isEmpty()
    assert collect_tuples(raw.trips.read(["2024-01"]).select("fee")) == [(0.75,)]
    assert data_files(f"{raw.trips.path}/file_month=2024-02") == february_files


def test_weather_backfill_preserves_existing_documents_without_duplicates(lake, raw):
    body = " " + make_weather_body(["2024-01-01T00:00", None, "junk"])
    backfill_weather(
        lake.raw, make_downloads_df(make_download(1, body), make_download(2, body))
    )

    report_df = backfill_weather(
        lake.raw,
        make_downloads_df(
            make_download(2, body), make_download(3, body), make_download(4, "{")
        ),
    )

    actual_df = report_df.select("doc_id", "status", "hours")
    assert_same_rows(
        actual_df, [(2, "ingested", 3), (3, "ingested", 3), (4, "failed", None)]
    )
    assert_same_rows(
        raw.weather.read().select("doc_id", "body"), [(1, body), (2, body), (3, body)]
    )


def test_ingest_weather_month_is_idempotent_and_writes_nothing_on_failure(
    spark, lake, raw
):
    def ingest(**kwargs):
        result = ingest_weather_month(spark, lake.landing, lake.raw, **kwargs)
        return result.last_day, result.status, result.hours

    body = make_weather_body(["2024-02-01T00:00"])
    write_text(f"{lake.landing}/weather/weather_2024-02.json", body)
    write_text(f"{lake.landing}/weather/weather_2024-03.json", body[:-1])

    assert ingest(run_date=date(2024, 4, 5)) == (date(2024, 2, 29), "ingested", 1)
    files_before = data_files(lake.raw)
    assert ingest(month="2024-02") == (date(2024, 2, 29), "already_exists", None)
    assert ingest(month="2024-03") == (date(2024, 3, 31), "failed", None)
    assert data_files(lake.raw) == files_before
    assert collect_tuples(raw.weather.read().select("file_month", "body")) == [
        ("2024-02", body)
    ]


def test_weather_file_without_month_in_name_is_treated_as_date_range(spark, lake):
    write_text(
        f"{lake.landing}/weather/weather_20250401120000.json", make_weather_body([])
    )
    assert (
        LandingZone(spark, lake.landing).weather_downloads().first().file_month is None
    )


def test_zone_refresh_reports_rejected_lines_and_keeps_snapshot_on_invalid_download(
    spark, lake, raw
):
    def refresh(*lines):
        write_text(f"{lake.landing}/zones.csv", "\r\n".join(lines))
        return collect_tuples(
            refresh_zones(
                lake.raw, read_lookup_lines(spark, f"{lake.landing}/zones.csv")
            )
        )

    snapshot = [(1, None, ' The "Hub", east', "N/A")]
    lines = [
        '1,""," The ""Hub"", east",N/A',
        "",
        "2,a,b",
        "x,a,b,c",
        "3,a,b,c",
        "3,a,b,c",
    ]
    assert refresh(ZONES_CSV_HEADER, *lines) == snapshot
    rejected_df = raw.rejected_zone_lines.read().select("line_no", "reason")
    assert_same_rows(
        rejected_df,
        [(4, "field_count"), (5, "bad_id"), (6, "repeated_id"), (7, "repeated_id")],
    )

    assert refresh("<html>", "Try again later", "</html>") == snapshot
    assert refresh(ZONES_CSV_HEADER, "2,a,b,c") == [(2, "a", "b", "c")]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_zone_refresh_preserves_special_characters_in_names(spark, lake, quoting):
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("\",\\ #'\ta", repeat=length)
    ]
    zones = [(zone_id, name, name, name) for zone_id, name in enumerate(names)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([ZONES_CSV_HEADER.split(","), *zones])
    write_text(f"{lake.landing}/zones.csv", buffer.getvalue())

    lines_df = read_lookup_lines(spark, f"{lake.landing}/zones.csv")

    assert sorted(collect_tuples(refresh_zones(lake.raw, lines_df))) == zones

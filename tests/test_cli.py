"""End-to-end CLI tests, from landing files to report output."""

import io
import json
from contextlib import redirect_stdout

import pytest

from fareline.cli import main
from fareline.cli.streams import TRACKED_TABLES
from fareline.plans.serving import REPORTS, ROW_LEVEL_REPORTS
from fareline.schemas import RIDE_EVENT_SCHEMA, TRIP_SCHEMA
from fareline.sources.live import LiveLayer
from fareline.sources.topics import FolderTopic
from tests.builders import (
    event,
    make_message,
    make_messages_df,
    make_payload,
    trip,
    make_weather_body,
    write_parquet,
    write_text,
)
from tests.compare import collect_tuples

EQUIVALENT_QUERIES = {
    "weather": "weather_summary",
    "season": "season_summary",
    "months": "monthly_comparison",
    "top-zones": "top_zones",
    "scaled-figures": "dashboard_scaled_figures",
    "temperature-trend": "temperature_trend",
    "top-zones-per-day": "top_zones_per_day",
    "borough-months": "borough_month_totals",
    "hour-profile": "zone_hour_profile",
    "flows": "zone_flows",
    "vendors": "vendor_monthly_report",
    "rain": "zone_rain_sensitivity",
}

# Maps each live table to a column and its expected values after the single test event.
EXPECTED_LIVE_VALUES = {
    "kpis": ("sum_amount", [60]),
    "weather_hours": ("avg_speed", [30]),
    "panels": ("label", ["12", "North", "card"]),
    "alerts": ("amount", [60]),
    "borough_windows": ("sum_amount", [60] * 4),
    "latest_rides": ("dropoff_lat", [40.8]),
    "rides": ("taxi_id", [7]),
    "shifts": ("total_fare", [20]),
}


def run(*argv):
    with redirect_stdout(io.StringIO()) as stdout:
        assert main([str(arg) for arg in argv]) == 0
    return [json.loads(line) for line in stdout.getvalue().splitlines()]


def land_january(root):
    write_parquet(
        root / "landing/trips/trips_2024-01.parquet",
        [trip(), trip("2024-01-11")],
        TRIP_SCHEMA,
    )
    write_text(
        root / "landing/weather/2024-01.json", make_weather_body(["2024-01-10T08:00"])
    )
    write_text(
        root / "zones.csv", "LocationID,Borough,Zone,service_zone\n1,North,Hub,Core\n"
    )
    run("refresh-zones", root / "zones.csv", "--lake", root)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Return the root of a lake populated by the monthly job and the consumer."""
    root = tmp_path_factory.mktemp("lake")
    land_january(root)
    (result,) = run("monthly", "--lake", root, "--run-date", "2024-03-05")
    assert list(result.values()) == ["2024-01", "ingested", "ingested", True]
    run("build-revenue", "--lake", root)
    payload = make_payload(total_amount=60, pickup_borough="North", payment_type="card")
    FolderTopic(spark, f"{root}/landing/topic").append(
        make_messages_df(make_message(1, payload))
    )
    run("consume", "--lake", root, "--from-beginning")
    return root


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_returns_rows_from_stored_tables(spark, built, tmp_path, name):
    if name in ROW_LEVEL_REPORTS:
        run("report", name, "--lake", built, "--output", tmp_path / "out")
        assert spark.read.parquet(str(tmp_path / "out")).count()
    else:
        assert run("report", name, "--lake", built)


@pytest.mark.parametrize("table", TRACKED_TABLES)
def test_track_populates_every_live_table_from_topic(spark, built, table):
    run("track", table, "--lake", built, "--state-partitions", 2)
    column, expected = EXPECTED_LIVE_VALUES[table]
    live_df = getattr(LiveLayer(spark, f"{built}/live"), table).read()
    assert (
        sorted(value for (value,) in collect_tuples(live_df.select(column))) == expected
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_reports_filter_by_date_range(built):
    (summary,) = run("report", "trips", "--lake", built, "--date-from", "2024-01-11")
    assert (summary["total_trips"], summary["days_count"]) == (1, 1)
    (zone,) = run("report", "top-zones", "--lake", built, "--date-from", "2024-01-11")
    (weather,) = run("report", "weather", "--lake", built, "--date-from", "2024-01-11")
    assert (zone["total_revenue_usd"], weather["records_count"]) == (10, 0)


def test_streaming_already_ingested_files_adds_no_duplicates(spark, tmp_path):
    land_january(tmp_path)
    drifted_schema = {
        **TRIP_SCHEMA,
        "passenger_count": "bigint",
        "congestion_fee": "double",
    }
    landing_dir = tmp_path / "landing/trips"
    write_parquet(
        landing_dir / "more_2024-01.parquet",
        [trip(congestion_fee=0.75)],
        drifted_schema,
    )
    run("monthly", "--lake", tmp_path, "--month", "2024-01", "--stop-after", "gold")
    run("track-trips", landing_dir, "--lake", tmp_path)
    assert run("report", "trips", "--lake", tmp_path)[0]["total_trips"] == 3


def test_sql_command_queries_registered_views(built):
    statement = """
        SELECT zone_name, count(*) AS n FROM taxi JOIN zones ON zone_id = pulocationid GROUP BY ALL
    """
    assert run("sql", statement, "--lake", built) == [{"zone_name": "Hub", "n": 2}]


def test_individual_steps_handle_initial_load_and_republished_month(spark, tmp_path):
    def run_step(*argv):
        return run(*argv, "--lake", tmp_path, "--gold", tmp_path / "elsewhere")

    land_january(tmp_path)
    assert run_step("backfill-trips", "2024-01")[0]["rows_written"] == 2
    assert (
        run_step("ingest-trips", "--month", "2024-01")[0]["status"] == "already_exists"
    )
    assert run_step("ingest-weather", "--month", "2024-01")[0]["hours"] == 1
    assert run_step("backfill-weather") == []
    assert [len(run_step(name)) for name in ("silver", "gold", "warehouse")] == [
        3,
        5,
        6,
    ]
    assert (tmp_path / "elsewhere/kpi_daily").exists()

    run_step("build-revenue")
    write_parquet(
        tmp_path / "landing/trips/trips_2024-01.parquet",
        [trip(), trip("2024-01-12")],
        TRIP_SCHEMA,
    )
    assert {row["action"] for row in run_step("refresh-revenue", "2024-01")} == {
        "insert",
        "delete",
    }
    assert run_step("replace-trips", "2024-01")[0]["rows_added"] == 1
    run_step("merge-silver", "2024-01")
    run_step("track-trips", tmp_path / "landing/trips")
    assert run_step("report", "trips")[0]["days_count"] == 2


def test_new_consumer_starts_from_latest_offset(spark, tmp_path):
    write_parquet(tmp_path / "events.parquet", [event(1)], RIDE_EVENT_SCHEMA)
    for _ in range(2):
        run("publish", tmp_path / "events.parquet", "--lake", tmp_path)
        run("consume", "--lake", tmp_path)
    assert run("report", "live-kpis", "--lake", tmp_path)[0]["events_count"] == 1


def test_extract_query_writes_parquet_output(spark, odd_extract, tmp_path):
    assert run("query", "top_zones", odd_extract, "--output", tmp_path / "out") == []
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ("report trips", "no complete table"),
        ("report live-table", "needs --output"),
        ("report live-kpis --date-to 2024-01-01", "takes no dates"),
        ("monthly --require-weather", "no sound weather"),
        ("silver", "taxi_clean would be empty"),
        ("merge-silver 2030-01", "does not hold 2030-01"),
        ("replace-trips 2030-01", "no trip file for 2030-01"),
        ("gold --first-day 2030-01-01", "cannot start on 2030-01-01"),
        ("refresh-zones nowhere.csv", "does not exist"),
    ],
)
def test_invalid_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog, mistake, complaint
):
    assert main([*mistake.split(), "--lake", str(tmp_path)]) == 1
    assert complaint in caplog.text

"""Ingest monthly trip files from the landing zone into the raw layer."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fareline.frames import literal_frame
from fareline.functions.numbers import exact_sum, finite, coalesce_zero
from fareline.operators import load_requests
from fareline.operators.changes import count_row_changes
from fareline.operators.load_requests import (
    FAILED,
    INGESTED,
    NOT_AVAILABLE,
    PUBLICATION_LAG_MONTHS,
)
from fareline.session import run_concurrently
from fareline.sources.landing import LandingZone
from fareline.sources.raw import RawLayer, collect_file_months, has_trip_timestamps
from fareline.sources.trip_files import conform_trips, read_trip_files

log = logging.getLogger(__name__)

# Q1 of each year compared in the reports.
DEFAULT_BACKFILL_MONTHS = (
    "2024-01",
    "2024-02",
    "2024-03",
    "2025-01",
    "2025-02",
    "2025-03",
)

_BACKFILL_REPORT_SCHEMA = {
    "month": "string",
    "status": "string",
    "rows_read": "bigint",
    "rows_written": "bigint",
}
_MONTH_CHANGE_SCHEMA = {
    "file_month": "string",
    "action": "string",
    "rows_removed": "bigint",
    "rows_added": "bigint",
}


def backfill_trips(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    months: Sequence[str] = DEFAULT_BACKFILL_MONTHS,
) -> DataFrame:
    """Load the given months concurrently, overwriting existing data, and return their row counts.

    A missing or unreadable month is reported as ``failed`` and its existing data is preserved.
    """
    paths_by_month = LandingZone(spark, landing_dir).trip_months()
    raw = RawLayer(spark, raw_dir).trips

    def load_month(month: str) -> tuple[str, str, int, int]:
        if month not in paths_by_month:
            log.warning("no trip file for %s in %s", month, landing_dir)
            return month, FAILED, 0, 0
        try:
            counts = raw.store_month(
                month, read_trip_files(spark, *paths_by_month[month])
            )
        except (ValueError, PySparkException, Py4JJavaError):
            log.exception("could not load the trips of %s", month)
            return month, FAILED, 0, 0
        return month, INGESTED, *counts

    report = run_concurrently(
        spark, (partial(load_month, month) for month in dict.fromkeys(months))
    )
    return literal_frame(spark, report, _BACKFILL_REPORT_SCHEMA)


def load_landed_trips(spark: SparkSession, landing_dir: str, raw_dir: str) -> DataFrame:
    """Backfill every month in the landing zone and return the report with monthly control totals.

    The totals cover stored card trips, trips with a non-null congestion fee, passengers and fares.
    """
    months = sorted(LandingZone(spark, landing_dir).trip_months())
    report = backfill_trips(spark, landing_dir, raw_dir, months)
    ingested_months = [
        row.month for row in report.filter(F.col("status") == INGESTED).collect()
    ]
    trips = RawLayer(spark, raw_dir).trips.read(ingested_months)
    fee = F.col("congestion_fee") if "congestion_fee" in trips.columns else F.lit(None)
    totals = trips.groupBy(F.col("file_month").alias("month")).agg(
        F.count_if(F.col("payment_type") == 1).alias("card_rows"),
        F.count(fee).alias("fee_rows"),
        exact_sum(finite("passenger_count")).alias("passengers"),
        exact_sum(finite("fare_amount")).alias("fare_total"),
    )
    return report.join(totals, "month", "left").fillna(0)


def ingest_requested_trips(
    landing_dir: str,
    raw_dir: str,
    requests: DataFrame,
    lag: int = PUBLICATION_LAG_MONTHS,
) -> DataFrame:
    """Ingest each requested month exactly once and return a status and row count per request.

    The status is ``ingested``, ``already_exists`` if the month is already stored (it is left
    unchanged), or ``not_available`` if it is not published yet. All other errors propagate.
    """
    spark = requests.sparkSession
    paths_by_month = LandingZone(spark, landing_dir).trip_months()
    raw = RawLayer(spark, raw_dir).trips
    stored_months = raw.months()
    requests = load_requests.with_month(requests, lag)

    def load_month(month: str) -> tuple[str, int]:
        counts = raw.store_month(month, read_trip_files(spark, *paths_by_month[month]))
        return month, counts.rows_written

    pending_months = load_requests.get_requested_months(
        requests, paths_by_month.keys() - stored_months
    )
    row_counts = run_concurrently(
        spark, (partial(load_month, month) for month in pending_months)
    )
    loads = literal_frame(
        spark, row_counts, {"month": "string", "rows_written": "bigint"}
    )
    return load_requests.with_request_status(
        requests, loads, stored_months, otherwise=NOT_AVAILABLE
    )


def ingest_trip_month(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    month: str | None = None,
    run_date: date | None = None,
    lag: int = PUBLICATION_LAG_MONTHS,
) -> Row:
    """Ingest one month unless already stored. Defaults to ``lag`` months before ``run_date``."""
    request = load_requests.create_load_request(spark, month, run_date)
    return (
        ingest_requested_trips(landing_dir, raw_dir, request, lag)
        .drop("request_id")
        .first()
    )


def replace_trip_months(raw_dir: str, incoming: DataFrame) -> DataFrame:
    """Write republished and new monthly files and return a change summary for every raw month.

    Only the incoming months are compared and overwritten. Any new columns are written too.
    """
    spark = incoming.sparkSession
    raw = RawLayer(spark, raw_dir).trips
    incoming = conform_trips(incoming)
    stored_months = raw.months()
    incoming_months = set(collect_file_months(incoming))

    # Collect the diff before overwriting the partitions it reads.
    diff = count_row_changes(
        raw.read(incoming_months), incoming.filter(has_trip_timestamps()), "file_month"
    )
    changes = {
        row.file_month: (row.rows_removed, row.rows_added) for row in diff.collect()
    }
    raw.store(incoming)

    def get_action(month: str) -> str:
        if month not in incoming_months:
            return "kept"
        return "replaced" if month in stored_months else "added"

    rows = [
        (month, get_action(month), *changes.get(month, (0, 0)))
        for month in stored_months | incoming_months
    ]
    report = literal_frame(spark, sorted(rows), _MONTH_CHANGE_SCHEMA)
    rows_after = coalesce_zero("count")
    return report.join(
        raw.read().groupBy("file_month").count(), "file_month", "left"
    ).select(
        "file_month",
        "action",
        (rows_after + F.col("rows_removed") - F.col("rows_added")).alias("rows_before"),
        rows_after.alias("rows_after"),
        "rows_removed",
        "rows_added",
    )

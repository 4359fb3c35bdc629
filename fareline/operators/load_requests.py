"""Target month and status resolution for monthly load requests."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import literal_frame
from fareline.functions.clock import format_month
from fareline.schemas import LOAD_REQUEST_SCHEMA

# Monthly trip data is published with a lag of about two months.
PUBLICATION_LAG_MONTHS = 2

INGESTED = "ingested"
ALREADY_EXISTS = "already_exists"
NOT_AVAILABLE = "not_available"
FAILED = "failed"


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def create_load_request(
    spark: SparkSession, month: str | None, run_date: date | None
) -> DataFrame:
    """Create a single-row load request. ``run_date`` defaults to today (UTC)."""
    return literal_frame(
        spark, [(1, run_date or utc_today(), month)], LOAD_REQUEST_SCHEMA
    )


def with_month(requests: DataFrame, lag: int = PUBLICATION_LAG_MONTHS) -> DataFrame:
    """Add ``month``: ``target_month`` verbatim if set, else ``lag`` months before the request."""
    default = format_month(F.add_months(F.col("requested_at").cast("date"), -lag))
    target = F.col("target_month")
    return requests.withColumn("month", F.when(target != "", target).otherwise(default))


def get_requested_months(requests: DataFrame, months: Collection[str]) -> list[str]:
    """Return the sorted subset of ``months`` that have at least one request."""
    requested_months = (
        requests.filter(F.col("month").isin(*months)).select("month").distinct()
    )
    return sorted(row.month for row in requested_months.collect())


def with_request_status(
    requests: DataFrame,
    loads: DataFrame,
    existing_months: Collection[str],
    otherwise: str,
) -> DataFrame:
    """Add each request's ``status``, as if requests were processed in chronological order.

    ``loads`` has one row per ``month`` loaded in this run. The earliest request for that month is
    marked as ingested and receives the row's other columns. Requests whose month is still not
    stored get the status ``otherwise``.
    """
    first_requests = requests.groupBy("month").agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias(
            "first_request"
        )
    )
    triggered_load = F.col("request_id") == F.col("first_request")
    status = (
        F.when(triggered_load, INGESTED)
        .when(
            F.isnotnull("first_request") | F.col("month").isin(*existing_months),
            ALREADY_EXISTS,
        )
        .otherwise(otherwise)
    )
    load_columns = [
        F.when(triggered_load, F.col(name)).alias(name)
        for name in loads.drop("month").columns
    ]
    return requests.join(first_requests.join(loads, "month"), "month", "left").select(
        "request_id", "month", status.alias("status"), *load_columns
    )

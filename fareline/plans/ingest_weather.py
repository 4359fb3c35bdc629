"""Ingest weather downloads into the raw layer. Response bodies are stored unchanged."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small
from fareline.functions.clock import parse_month, second_stamp
from fareline.functions.strict_json import is_json_object
from fareline.operators import load_requests
from fareline.operators.load_requests import FAILED, INGESTED, PUBLICATION_LAG_MONTHS
from fareline.operators.weather import count_hourly_entries
from fareline.schemas import WEATHER_DOWNLOAD_SCHEMA
from fareline.sources.landing import LandingZone
from fareline.sources.raw import RawLayer, collect_file_months, month_of_folder
from fareline.sources.scratch import materialize


def backfill_weather(raw_dir: str, downloads: DataFrame) -> DataFrame:
    """Append date-range downloads and return the load timestamp, status and hour count of each.

    Overlapping downloads are all kept and are deduplicated during cleaning. A download whose body
    is not a JSON object is marked ``failed`` and not written. Already stored downloads are skipped.
    """
    raw = RawLayer(downloads.sparkSession, raw_dir).weather
    is_range = F.isnull("file_month")
    new_downloads = range_downloads = downloads.filter(is_range).select(
        *WEATHER_DOWNLOAD_SCHEMA
    )
    if raw.exists():
        # Materialize the stored IDs so they can be broadcast, which avoids shuffling the bodies.
        stored_ids = materialize(raw.read().filter(is_range).select("doc_id"))
        new_downloads = range_downloads.join(
            broadcast_if_small(stored_ids), "doc_id", "left_anti"
        )
    raw.append(new_downloads.filter(is_json_object(F.col("body"))))

    hour_count = count_hourly_entries(F.col("body"))
    stored_counts = (
        raw.read().filter(is_range).select("doc_id", hour_count.alias("hours"))
    )
    return range_downloads.join(stored_counts, "doc_id", "left").select(
        "doc_id",
        second_stamp(F.col("loaded_at")).alias("load_stamp"),
        F.when(F.isnull("hours"), FAILED).otherwise(INGESTED).alias("status"),
        "hours",
    )


def _get_earliest_valid_downloads(downloads: DataFrame) -> DataFrame:
    """Return each month's earliest download whose body is a JSON object."""
    earliest_first = Window.partitionBy("file_month").orderBy("loaded_at", "doc_id")
    valid_downloads = downloads.filter(is_json_object(F.col("body")))
    ranked = valid_downloads.withColumn("turn", F.row_number().over(earliest_first))
    return ranked.filter(F.col("turn") == 1).select(*WEATHER_DOWNLOAD_SCHEMA)


def ingest_requested_weather(
    raw_dir: str,
    downloads: DataFrame,
    requests: DataFrame,
    lag: int = PUBLICATION_LAG_MONTHS,
) -> DataFrame:
    """Ingest one download per requested calendar month and return the status of each request.

    The status is ``ingested``, ``already_exists`` if the month is already stored (it is left
    unchanged), or ``failed`` if it is invalid or has no valid download. Each month is a single
    file that only becomes visible on commit, so an interrupted load leaves no partial month.
    """
    raw = RawLayer(requests.sparkSession, raw_dir).weather
    stored_months = {
        month_of_folder(f"/{partition}") for partition in raw.stored_partitions()
    }
    available_months = set(
        collect_file_months(
            downloads.filter(parse_month(F.col("file_month")).isNotNull())
        )
    )
    requests = load_requests.with_month(requests, lag)

    is_pending = F.col("file_month").isin(
        load_requests.get_requested_months(requests, available_months - stored_months)
    )
    raw.append(_get_earliest_valid_downloads(downloads.filter(is_pending)))

    loads = (
        raw.read()
        .filter(is_pending)
        .withColumn("hours", count_hourly_entries(F.col("body")))
    )
    report = load_requests.with_request_status(
        requests,
        loads.select(F.col("file_month").alias("month"), "doc_id", "hours"),
        stored_months,
        otherwise=FAILED,
    )
    first_day = parse_month(F.col("month"))
    return report.select(
        "request_id",
        "month",
        first_day.alias("first_day"),
        F.last_day(first_day).alias("last_day"),
        "status",
        "doc_id",
        "hours",
    )


def ingest_weather_month(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    month: str | None = None,
    run_date: date | None = None,
    lag: int = PUBLICATION_LAG_MONTHS,
) -> Row:
    """Ingest one month unless already stored. Defaults to ``lag`` months before ``run_date``."""
    downloads = LandingZone(spark, landing_dir).weather_downloads()
    request = load_requests.create_load_request(spark, month, run_date)
    return (
        ingest_requested_weather(raw_dir, downloads, request, lag)
        .drop("request_id")
        .first()
    )

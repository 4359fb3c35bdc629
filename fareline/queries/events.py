"""Live dashboard queries and ride event audits, run in batch on an extract."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import event_audits, events, fleet
from fareline.queries.extract import Extract


def _read_ride_events(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Extract(spark, extract_dir).table("ride_events")


def live_event_preview(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the ten latest events with the total event count."""
    return events.event_preview(_read_ride_events(spark, extract_dir))


def live_event_listing(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return all events with coarsened locations and the total event count."""
    return events.event_listing(_read_ride_events(spark, extract_dir))


def live_kpis(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the live KPIs and the high-amount alert."""
    return events.live_kpis(_read_ride_events(spark, extract_dir))


def live_amount_histogram(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return a 15-bin histogram of event amounts, with underflow and overflow buckets."""
    return events.amount_histogram(_read_ride_events(spark, extract_dir))


def live_borough_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the event count and mean amount by pickup borough."""
    return events.borough_report(_read_ride_events(spark, extract_dir))


def live_payment_mix(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the count and share of events by payment type."""
    return events.payment_mix(_read_ride_events(spark, extract_dir))


def live_amount_flags(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each event's amount, distance, passenger count and high-amount flag."""
    flagged = events.flag_high_amounts(_read_ride_events(spark, extract_dir))
    return flagged.select(
        "event_id", "total_amount", "trip_distance", "passenger_count", "anomalie"
    )


def event_delay_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report event arrival delay and out-of-order lag by date received."""
    return event_audits.delay_report(_read_ride_events(spark, extract_dir))


def coarse_location_audit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count coarsened routes by the number of taxis that share them."""
    return event_audits.audit_location_privacy(_read_ride_events(spark, extract_dir))


def approx_active_taxis(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the approximate distinct taxi count by borough, per day and trailing week."""
    return fleet.estimate_active_taxis(_read_ride_events(spark, extract_dir))

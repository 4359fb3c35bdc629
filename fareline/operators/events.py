"""Metrics and dashboard panels for ride events. Late and resent events are counted as normal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.numbers import (
    exact_mean,
    exact_sum,
    finite,
    coalesce_zero,
    parse_number,
)
from fareline.schemas import COORDINATES, RIDE_SCHEMA

HIGH_AMOUNT_THRESHOLD = 55
COORDINATE_DIGITS = 2
PREVIEW_LIMIT = 10


@dataclass(frozen=True)
class Bins:
    """Equal-width bins over ``[low, high)``, numbered from 1.

    Bucket 0 is the underflow bucket and ``count + 1`` is the overflow bucket.
    """

    low: float
    high: float
    count: int

    @property
    def width(self) -> float:
        """The width of one bin."""
        return (self.high - self.low) / self.count

    def bucket(self, value: Column) -> Column:
        """Return the bucket index of a value. Lower edges are inclusive."""
        return (
            F.when(value < self.low, 0)
            .when(value >= self.high, self.count + 1)
            .otherwise(F.floor((value - self.low) / self.width) + 1)
            .cast("int")
        )

    def lower_edge(self, bucket: Column) -> Column:
        """Return a bucket's lower edge; null for underflow and beyond the overflow bucket."""
        return F.when(
            bucket.between(1, self.count + 1), (bucket - 1) * self.width + self.low
        )


AMOUNT_BINS = Bins(low=5, high=80, count=15)


def parse_numeric_columns(events: DataFrame) -> DataFrame:
    """Parse ``total_amount``, ``trip_distance`` and ``passenger_count`` from strings to numbers.

    Strings that are not finite decimal numbers become null. An amount that is null in the input
    falls back to ``fare``. Columns that are absent or already numeric are skipped.
    """
    parsed_columns = {
        "total_amount": F.when(F.isnull("total_amount"), finite("fare")).otherwise(
            parse_number("total_amount")
        ),
        "trip_distance": parse_number("trip_distance"),
        "passenger_count": parse_number("passenger_count"),
    }
    string_columns = {name for name, dtype in events.dtypes if dtype == "string"}
    return events.withColumns(
        {
            name: value
            for name, value in parsed_columns.items()
            if name in string_columns
        }
    )


def generalize_coordinates(
    events: DataFrame, digits: int = COORDINATE_DIGITS
) -> DataFrame:
    """Round any coordinate columns present. Two decimal places give a precision of about 1 km."""
    coordinate_columns = [name for name in COORDINATES if name in events.columns]
    return events.withColumns(
        {name: F.round(name, digits) for name in coordinate_columns}
    )


def is_high_amount(threshold: float = HIGH_AMOUNT_THRESHOLD) -> Column:
    """Check if the numeric ``total_amount`` is strictly above the threshold; false if null."""
    return F.coalesce(F.col("total_amount") > threshold, F.lit(False))


def flag_high_amounts(
    events: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD
) -> DataFrame:
    """Parse the numeric columns and flag high-amount events in ``anomalie``."""
    return parse_numeric_columns(events).withColumn(
        "anomalie", is_high_amount(threshold)
    )


def high_amount_alerts(
    events: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return one alert per high-amount event, with rounded pickup coordinates."""
    high_amount_events = parse_numeric_columns(events).filter(is_high_amount(threshold))
    return generalize_coordinates(high_amount_events).select(
        "event_id",
        "taxi_id",
        "event_time",
        "pickup_borough",
        "pickup_lat",
        "pickup_lon",
        F.col("total_amount").alias("amount"),
    )


def live_kpis(events: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD) -> DataFrame:
    """Return the KPIs as a single row, with ``alert`` set if any amount exceeds the threshold."""
    kpis = parse_numeric_columns(events).agg(
        F.count("*").alias("events_count"),
        exact_mean("total_amount").alias("avg_amount"),
        coalesce_zero(exact_sum("total_amount")).alias("sum_amount"),
        exact_mean("trip_distance").alias("avg_distance"),
        F.count_if(is_high_amount(threshold)).alias("nb_anomalies"),
    )
    return kpis.withColumn("alert", F.col("nb_anomalies") > 0)


def amount_histogram(events: DataFrame, bins: Bins = AMOUNT_BINS) -> DataFrame:
    """Count events with a non-null amount per bucket, and include each bucket's edges."""
    by_bucket = parse_numeric_columns(events).groupBy(
        bins.bucket(F.col("total_amount")).alias("bucket")
    )
    counts = by_bucket.agg(F.count("total_amount").alias("nb_events"))
    return counts.filter(F.col("nb_events") > 0).select(
        "bucket",
        bins.lower_edge(F.col("bucket")).alias("bin_low"),
        bins.lower_edge(F.col("bucket") + 1).alias("bin_high"),
        "nb_events",
    )


def borough_report(events: DataFrame) -> DataFrame:
    """Return the event count and mean amount per pickup borough, by descending count."""
    valid_events = parse_numeric_columns(events).filter(F.isnotnull("pickup_borough"))
    borough_stats = valid_events.groupBy(F.col("pickup_borough").alias("borough")).agg(
        F.count("*").alias("nb_events"), exact_mean("total_amount").alias("avg_amount")
    )
    return borough_stats.orderBy(F.desc("nb_events"), "borough")


def borough_amounts(events: DataFrame) -> DataFrame:
    """Return the mean amount per pickup borough, in ascending order."""
    borough_stats = borough_report(events).select("borough", "avg_amount")
    return borough_stats.orderBy(F.asc_nulls_last("avg_amount"), "borough")


def payment_mix(events: DataFrame) -> DataFrame:
    """Return the event count and share per payment type, by descending count.

    Shares exclude events with a null payment type; ``total_events`` includes them.
    """
    payment_counts = events.groupBy("payment_type").agg(
        F.count("*").alias("nb_events"), F.count("payment_type").alias("typed")
    )
    # The subquery and main query each need both counts, so Spark reuses one scan and shuffle.
    sums = F.struct(*(F.sum(name).alias(name) for name in ("nb_events", "typed")))
    totals = payment_counts.agg(sums).scalar()
    payment_shares = payment_counts.filter(F.col("typed") > 0).select(
        "payment_type",
        "nb_events",
        (F.col("nb_events") / totals["typed"]).alias("share"),
        totals["nb_events"].alias("total_events"),
    )
    return payment_shares.orderBy(F.desc("nb_events"), "payment_type")


def panel_counts(events: DataFrame, bins: Bins = AMOUNT_BINS) -> DataFrame:
    """Return event count and mean amount by ``panel`` (borough, payment, amount) and ``label``."""
    labels = {
        "borough": F.col("pickup_borough"),
        "payment": F.col("payment_type"),
        "amount": bins.bucket(F.col("total_amount")).cast("string"),
    }
    labeled_events = parse_numeric_columns(events).withColumns(labels)
    unpivoted = labeled_events.unpivot("total_amount", list(labels), "panel", "label")
    return (
        unpivoted.filter(F.isnotnull("label"))
        .groupBy("panel", "label")
        .agg(
            F.count("*").alias("nb_events"),
            exact_mean("total_amount").alias("avg_amount"),
        )
    )


def with_panel_shares(counts: DataFrame) -> DataFrame:
    """Add each label's ``share`` of its panel to the result of ``panel_counts``."""
    panel_total = F.sum("nb_events").over(Window.partitionBy("panel"))
    return counts.withColumn("share", F.col("nb_events") / panel_total)


def borough_windows(
    events: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    threshold: float = HIGH_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Count events and high amounts and sum revenue per borough and sliding event-time window."""
    valid_events = parse_numeric_columns(events).filter(
        F.isnotnull("event_time") & F.isnotnull("pickup_borough")
    )
    window_stats = valid_events.groupBy(
        F.window("event_time", window_duration, slide_duration), "pickup_borough"
    ).agg(
        F.count("*").alias("nb_events"),
        coalesce_zero(exact_sum("total_amount")).alias("sum_amount"),
        F.count_if(is_high_amount(threshold)).alias("nb_anomalies"),
    )
    return window_stats.select(
        F.col("window.start").alias("window_start"),
        F.col("pickup_borough").alias("borough"),
        "nb_events",
        "sum_amount",
        "nb_anomalies",
    )


def event_count(events: DataFrame) -> DataFrame:
    """Count all events, as ``events_count``."""
    return events.agg(F.count("*").alias("events_count"))


def event_listing(events: DataFrame) -> DataFrame:
    """Return all events, unsorted and unshuffled, with rounded coordinates and the total count."""
    renamed = events.withColumnRenamed("received_at", "ingested_at")
    generalized = generalize_coordinates(
        renamed.select("event_id", *RIDE_SCHEMA, "ingested_at")
    )
    return generalized.withColumn("events_count", event_count(events).scalar())


def event_preview(events: DataFrame, n: int | None = PREVIEW_LIMIT) -> DataFrame:
    """Return the ``n`` latest events, with rounded coordinates and the total event count.

    If ``n`` is ``None``, return all events, unsorted and therefore without a ``position`` column.
    """
    if n is None:
        generalized = generalize_coordinates(events.select("event_id", *RIDE_SCHEMA))
        return generalized.withColumn("events_count", event_count(events).scalar())
    latest_first = (F.desc_nulls_last("event_time"), F.asc("event_id"))
    latest_events = (
        events.select("event_id", *RIDE_SCHEMA).orderBy(*latest_first).limit(n)
    )
    return generalize_coordinates(latest_events).select(
        F.row_number().over(Window.orderBy(*latest_first)).alias("position"),
        "*",
        event_count(events).scalar().alias("events_count"),
    )

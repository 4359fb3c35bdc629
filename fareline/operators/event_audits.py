"""Audits of the ride event feed: arrival delay and re-identification risk of rounded locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.clock import MICROS_PER_SECOND, micros_between
from fareline.functions.numbers import finite, coalesce_zero
from fareline.operators.cleaning import drop_missing
from fareline.operators.events import COORDINATE_DIGITS, generalize_coordinates
from fareline.operators.ranks import percentile_rank, values_at_ranks
from fareline.schemas import COORDINATES
from fareline.sources.scratch import materialize

_DELAY_PERCENTILES = {"median_delay_s": 50, "p99_delay_s": 99, "max_delay_s": 100}
_TIMESTAMP_COLUMNS = ("received_at", "event_time")
_ARRIVAL_KEY = ("taxi_id", *_TIMESTAMP_COLUMNS)


def range_partition_arrivals(events: DataFrame) -> DataFrame:
    """Count events by taxi, arrival time and event time, and range-partition on that key.

    Events missing either timestamp are dropped. ``slice`` is the partition id; a boundary can fall
    between rows with the same taxi and arrival time. The result is materialized because
    recomputing it could produce different boundaries.
    """
    arrivals = drop_missing(events, _TIMESTAMP_COLUMNS).groupBy(*_ARRIVAL_KEY).count()
    partitioned = arrivals.repartitionByRange(*_ARRIVAL_KEY)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def count_out_of_order_events(arrivals: DataFrame) -> DataFrame:
    """Count the events received after a later event from the same taxi, per arrival ``day``.

    A running maximum per taxi would send all rows with the shared default id to one task. Instead
    it runs within each partition from ``range_partition_arrivals``, seeded with the taxi's latest
    event time in the preceding partitions. Events with the same arrival time are sorted by event
    time, so they are never out of order relative to each other.
    """
    taxi_arrivals = arrivals.filter(F.isnotnull("taxi_id"))
    preceding_rows = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy("taxi_id").orderBy("slice").rowsBetween(*preceding_rows)
    )
    prior_max_times = (
        taxi_arrivals.groupBy("taxi_id", "slice")
        .agg(F.max("event_time").alias("latest"))
        .select(
            "taxi_id",
            "slice",
            F.max("latest").over(preceding_partitions).alias("carried"),
        )
        .dropna()
    )
    partition_window = Window.partitionBy("taxi_id", "slice").orderBy(
        "received_at", "event_time"
    )
    latest_seen = F.greatest(
        F.max("event_time").over(partition_window.rowsBetween(*preceding_rows)),
        "carried",
    )
    return (
        taxi_arrivals.join(prior_max_times, ["taxi_id", "slice"], "left")
        .withColumn("overtaken", latest_seen > F.col("event_time"))
        .filter("overtaken")
        .groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(F.sum("count").alias("nb_out_of_order"))
    )


def delay_report(events: DataFrame) -> DataFrame:
    """Report exact delay percentiles and the out-of-order event count per arrival day.

    The events are scanned once, and all metrics are computed from the materialized arrivals.
    """
    arrivals = range_partition_arrivals(events)
    delays = arrivals.select(
        F.col("received_at").cast("date").alias("day"),
        micros_between(F.col("event_time"), F.col("received_at")).alias("value"),
        "count",
    )
    ranks = {
        name: percentile_rank(percent) for name, percent in _DELAY_PERCENTILES.items()
    }
    daily_stats = values_at_ranks(delays, ["day"], ranks).join(
        count_out_of_order_events(arrivals), "day", "left"
    )
    return daily_stats.select(
        "day",
        F.col("size").alias("nb_events"),
        *((F.col(name) / MICROS_PER_SECOND).alias(name) for name in ranks),
        coalesce_zero("nb_out_of_order").alias("nb_out_of_order"),
    )


def audit_location_privacy(
    events: DataFrame, digits: int = COORDINATE_DIGITS
) -> DataFrame:
    """Count generalized routes and their events by distinct taxis per route (k-anonymity).

    A route used by a single taxi still identifies it. The cumulative share uses an unpartitioned
    window over one row per taxi count; n events produce at most sqrt(2n) such rows.
    """
    locations = events.select(
        "taxi_id", *(finite(name).alias(name) for name in COORDINATES)
    )
    generalized = generalize_coordinates(
        drop_missing(locations, locations.columns), digits
    )
    routes = generalized.groupBy(*COORDINATES).agg(
        F.count_distinct("taxi_id").alias("nb_taxis"), F.count("*").alias("nb_events")
    )
    anonymity_levels = routes.groupBy("nb_taxis").agg(
        F.count("*").alias("nb_routes"), F.sum("nb_events").alias("nb_events")
    )
    cumulative_events = F.sum("nb_events").over(Window.orderBy("nb_taxis"))
    total_events = F.sum("nb_events").over(Window.partitionBy())
    return anonymity_levels.withColumn(
        "cumulative_share", cumulative_events / total_events
    )

"""Backfill the live table from the archive after an outage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import cached, union_by_name
from fareline.operators.messages import (
    decode_messages,
    rejected_messages,
    serving_events,
)
from fareline.schemas import MESSAGE_KEY
from fareline.sources.live import RECEIPT_DATE_FIELDS, LiveLayer
from fareline.sources.scratch import materialize


def _count_by_received_date(**tables: DataFrame) -> DataFrame:
    """Count each table's rows by received date, using its keyword as the count column name."""
    day = F.make_date(*RECEIPT_DATE_FIELDS).alias("day")
    tagged = union_by_name(
        df.select(day, F.lit(True).alias(name)) for name, df in tables.items()
    )
    return tagged.groupBy("day").agg(*(F.count(name).alias(name) for name in tables))


def replay_archive(spark: SparkSession, live_dir: str, since: date) -> DataFrame:
    """Insert valid messages archived since a date that are missing from the live table.

    Messages are matched by topic partition and offset, so replays are idempotent. Only the
    partitions from ``since`` onwards are decoded. Run this while the consumer is stopped.

    Returns:
        For each received date, the live row counts before and after the replay, and the number of
        replayed messages that were ``matched``, ``inserted`` and ``rejected``.
    """
    live = LiveLayer(spark, live_dir)
    replayed = decode_messages(
        live.archive.read().filter(F.make_date(*RECEIPT_DATE_FIELDS) >= since)
    )
    with cached(replayed.drop("payload")) as decoded:
        valid_events = serving_events(decoded).select(*live.events.columns)
        counts_before = materialize(
            _count_by_received_date(
                archived=live.archive.partition_values(),
                rows_before=live.events.read_or_empty(),
                valid=valid_events,
                rejected=rejected_messages(decoded),
            )
        )
        live.events.append_missing(valid_events, list(MESSAGE_KEY))
    daily_counts = counts_before.join(
        _count_by_received_date(rows_after=live.events.read()), "day", "left"
    ).fillna(0)
    inserted_count = F.col("rows_after") - F.col("rows_before")
    return daily_counts.select(
        "day",
        "rows_before",
        (F.col("valid") - inserted_count).alias("matched"),
        inserted_count.alias("inserted"),
        "rejected",
        "rows_after",
    )

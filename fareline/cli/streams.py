"""Streaming subcommands for publishing and consuming events and maintaining live tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.cli.options import (
    Command,
    argument,
    lake_from_args,
    lake_options,
    period_from_args,
    period_options,
    topic_from_args,
    topic_options,
)
from fareline.operators.messages import decode_messages, ride_events
from fareline.sources.live import LiveLayer
from fareline.sources.trip_files import stream_trip_files
from fareline.streaming import consumer, daily_mart, panels, publisher, taxis
from fareline.streaming.compaction import TARGET_FILE_BYTES, compact_archive
from fareline.streaming.replay import replay_archive

_EVENT_TRACKERS = {
    "panels": panels.track_panels,
    "alerts": panels.track_alerts,
    "borough_windows": panels.track_borough_windows,
    "latest_rides": taxis.track_latest_rides,
    "rides": taxis.track_rides,
    "shifts": taxis.track_shifts,
}
TRACKED_TABLES = ("kpis", "weather_hours", *_EVENT_TRACKERS)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of ride events to the topic."""
    publisher.publish_events(
        spark.read.parquet(args.events), topic_from_args(spark, args)
    )


def consume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive the topic's messages, write valid ones to the live table and quarantine the rest."""
    topic = topic_from_args(spark, args)
    live_dir = lake_from_args(args).live
    return consumer.consume(
        topic, live_dir, args.every, skip_backlog=not args.from_beginning
    )


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay archived messages to repair the live table."""
    return replay_archive(spark, lake_from_args(args).live, args.since)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in the archive's closed daily partitions."""
    archive = LiveLayer(spark, lake_from_args(args).live).archive
    return compact_archive(spark, archive.path, args.before, args.file_bytes)


def track(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Start a streaming query that updates one live-layer table from the topic."""
    if args.state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", args.state_partitions)
    lake = lake_from_args(args)
    messages = topic_from_args(spark, args).stream()
    if args.table == "kpis":
        return panels.track_kpis(messages, lake.live, args.every)
    events = ride_events(decode_messages(messages))
    if args.table == "weather_hours":
        return panels.track_weather_hours(events, lake.silver, lake.live, args.every)
    return _EVENT_TRACKERS[args.table](events, lake.live, args.every)


def track_trips(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update the silver trips table and the daily mart as trip files arrive in a directory."""
    lake = lake_from_args(args)
    trips = stream_trip_files(spark, args.folder)
    checkpoint = LiveLayer(spark, lake.live).checkpoint("daily_mart")
    return daily_mart.track_daily_mart(
        trips, lake.silver, lake.gold, checkpoint, args.every, period_from_args(args)
    )


_EVERY = argument(
    "--every", metavar="INTERVAL", help='keep running, as in --every "30 seconds"'
)
_FROM_BEGINNING = argument(
    "--from-beginning",
    action="store_true",
    help="at the first start, read the backlog too",
)
_TABLE = argument("table", choices=TRACKED_TABLES)
_SINCE = argument(
    "--since", required=True, type=date.fromisoformat, help="first date of receipt"
)
_BEFORE = argument(
    "--before", required=True, type=date.fromisoformat, help="first open day"
)
_FILE_BYTES = argument(
    "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="size to aim at"
)
_STATE_PARTITIONS = argument(
    "--state-partitions",
    type=int,
    help="fixed at the first start; default: the shuffle width",
)

COMMANDS = (
    Command(publish, [argument("events"), lake_options, topic_options]),
    Command(consume, [lake_options, topic_options, _EVERY, _FROM_BEGINNING]),
    Command(replay, [lake_options, _SINCE]),
    Command(compact, [lake_options, _BEFORE, _FILE_BYTES]),
    Command(track, [_TABLE, lake_options, topic_options, _EVERY, _STATE_PARTITIONS]),
    Command(track_trips, [argument("folder"), lake_options, period_options, _EVERY]),
)

"""Test that streaming output matches a single pass despite micro-batching, restarts and crashes."""

import os
from collections.abc import Callable
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fareline.schemas import RIDE_EVENT_SCHEMA, to_ddl
from fareline.sources.arrivals import stream_files
from fareline.sources.live import LiveLayer
from fareline.sources.tables import Table
from fareline.sources.topics import FolderTopic
from fareline.sources.trip_files import stream_trip_files
from fareline.streaming import panels, taxis
from fareline.streaming.daily_mart import track_daily_mart
from fareline.streaming.publisher import publish_events
from tests.builders import data_files, event, events, write_parquet
from tests.compare import assert_same_rows, collect_tuples


class Tracker(NamedTuple):
    feed: str
    start: Callable
    table: str


def make_live_starter(start_query):
    return lambda stream_df, lake: start_query(stream_df, lake.live)


def weather_hours(stream_df, lake):
    return panels.track_weather_hours(stream_df, lake.silver, lake.live)


def start_daily_mart(stream_df, lake):
    arrivals_df = stream_trip_files(stream_df.sparkSession, lake.landing)
    return track_daily_mart(
        arrivals_df, lake.silver, lake.gold, f"{lake.live}/checkpoints/daily_mart"
    )


def delete_last_checkpoint_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash right after the last batch write."""
    (commits_dir,) = Path(lake.live).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if str(last_batch_id) in file.name.split("."):
            file.unlink()


@pytest.fixture
def live(spark, lake):
    return LiveLayer(spark, lake.live)


@pytest.fixture
def topic(spark, lake):
    return FolderTopic(spark, f"{lake.landing}/topic").create()


@pytest.fixture
def deliver_events(spark, lake):
    """Return a helper that writes events to the landing zone and runs a streaming query on them."""

    def write_and_process(start_query, *rows):
        file_index = len(list(Path(lake.landing).glob("*")))
        write_parquet(f"{lake.landing}/{file_index}.parquet", rows, RIDE_EVENT_SCHEMA)
        stream_df = spark.readStream.schema(to_ddl(RIDE_EVENT_SCHEMA)).parquet(
            lake.landing
        )
        start_query(stream_df, lake.live).awaitTermination()

    return write_and_process


def offsets(table):
    return sorted(row.msg_offset for row in table.read().select("msg_offset").collect())


def test_late_event_merges_shifts_across_midnight_and_preserves_other_partitions(
    deliver_events, live
):
    event_times = ["2025-03-01 12:00", "2025-03-04 23:40", "2025-03-05 00:40"]
    deliver_events(
        taxis.track_shifts, *(event(n, time) for n, time in enumerate(event_times))
    )
    files_before = data_files(f"{live.shifts.path}/first_day=2025-03-01")

    deliver_events(taxis.track_shifts, event(9, "2025-03-05 00:10"))

    shifts_df = live.shifts.read().select("first_day", "nb_events")
    assert_same_rows(shifts_df, [(date(2025, 3, 1), 1), (date(2025, 3, 4), 3)])
    assert (
        files_before
        and data_files(f"{live.shifts.path}/first_day=2025-03-01") == files_before
    )


def test_micro_batch_prunes_unrelated_shift_partitions(deliver_events, live):
    deliver_events(
        taxis.track_shifts, event(1, "2025-03-03 12:00"), event(2, "2025-03-05 12:00")
    )
    (unrelated_file,) = data_files(f"{live.shifts.path}/first_day=2025-03-03")
    Path(unrelated_file).write_text("made unreadable for the test")

    deliver_events(
        taxis.track_shifts, event(3, "2020-01-01"), event(4, "2025-03-05 12:10")
    )

    extended_shift_df = live.shifts.read().filter("first_day = '2025-03-05'")
    assert collect_tuples(extended_shift_df.select("nb_events")) == [(2,)]


def test_backlog_is_processed_in_multiple_micro_batches(spark, live, lake, monkeypatch):
    monkeypatch.setattr("fareline.sources.arrivals.BATCH_BYTES_PER_CORE", 1)
    for file_index in range(3):
        rows = [event(file_index), event(10 + file_index, taxi_id=file_index)]
        write_parquet(f"{lake.landing}/{file_index}.parquet", rows, RIDE_EVENT_SCHEMA)

    query = taxis.track_rides(
        stream_files(spark, lake.landing, RIDE_EVENT_SCHEMA), live.folder
    )
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 2
    assert_same_rows(live.rides.read().select("taxi_id"), [(0,), (1,), (2,), (7,)])


def test_new_file_with_old_modification_time_is_processed(spark, live, lake):
    for file_index, mtime in enumerate([2_000_000_000, 1_000_000_000]):
        path = f"{lake.landing}/{file_index}.parquet"
        write_parquet(path, [event(file_index, total_amount="99")], RIDE_EVENT_SCHEMA)
        os.utime(path, (mtime, mtime))
        stream_df = stream_files(spark, lake.landing, RIDE_EVENT_SCHEMA)
        panels.track_alerts(stream_df, live.folder).awaitTermination()
    assert_same_rows(live.alerts.read().select("event_id"), [(0,), (1,)])


def test_upsert_recovers_from_failed_partition_replacement_without_data_loss(
    deliver_events, live, monkeypatch
):
    def truncate_and_fail(table, _partitions, df):
        table.overwrite(df.limit(0))
        raise OSError("connection lost")

    deliver_events(taxis.track_shifts, event(1, taxi_id=1), event(2, taxi_id=2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_partitions", truncate_and_fail)
        deliver_events(taxis.track_shifts, event(3, taxi_id=2))

    deliver_events(taxis.track_shifts)

    assert_same_rows(
        live.shifts.read().select("taxi_id", "nb_events"), [(1, 1), (2, 2)]
    )

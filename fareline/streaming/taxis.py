"""Streaming queries that track individual taxis and rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.frames import cached
from fareline.operators import fleet
from fareline.sources.live import LiveLayer
from fareline.streaming.sinks import (
    UpsertWriter,
    start,
    use_rocksdb_state_store,
    start_upsert_sink,
)


def track_latest_rides(
    events: DataFrame, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each taxi's latest ride and coarse position into a table keyed by taxi."""
    live = LiveLayer(events.sparkSession, live_dir)
    checkpoint = live.checkpoint("latest_rides")
    return start_upsert_sink(
        fleet.latest_rides(events), live.latest_rides, checkpoint, every
    )


def track_rides(
    events: DataFrame, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append rides, which meters sometimes resend with new event ids.

    A duplicate may arrive at any time, so state never expires. It is stored on disk and
    partitioned by the full ride key rather than by taxi. Each batch writes its own table
    partition, which a retry overwrites.
    """
    live = LiveLayer(events.sparkSession, live_dir)

    def write_batch(rides: DataFrame, _batch_id: int) -> None:
        live.rides.overwrite_partitions(rides)
        live.rides.mark_complete()

    writer = (
        fleet.deduplicate_rides(events)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    with use_rocksdb_state_store(events.sparkSession):
        return start(writer, live.checkpoint("rides"), every)


def _filter_shifts_spanning_days(shifts: DataFrame, days: DataFrame) -> DataFrame:
    """Return the stored shifts that overlap any of the days, using a partition-pruning filter."""
    epoch_days = [
        epoch_day for (epoch_day,) in days.select(F.unix_date("day")).collect()
    ]
    shift_days = F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))
    return shifts.filter(F.arrays_overlap(shift_days, F.lit(epoch_days)))


def track_shifts(
    events: DataFrame, live_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each taxi's shifts. A late event may extend a shift or merge two.

    Without a watermark, Spark's session windows would re-emit every shift after each batch, so
    the stored table serves as the state. It is partitioned by a shift's first and last day, so a
    batch reads only the shifts near its own dates, regardless of when they started.
    """
    live = LiveLayer(events.sparkSession, live_dir)
    checkpoint = live.checkpoint("shifts")
    upsert_writer = UpsertWriter(live.shifts, fleet.SHIFT_KEY, checkpoint)
    partition_cols = {
        "first_day": F.to_date("shift_start"),
        "last_day": F.to_date("shift_end"),
    }

    def compute_changes(new_shifts: DataFrame) -> DataFrame:
        candidate_shifts = _filter_shifts_spanning_days(
            live.shifts.read_or_empty(), fleet.get_affected_days(new_shifts)
        )
        return fleet.compute_shift_changes(candidate_shifts, new_shifts).withColumns(
            partition_cols
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(fleet.sessionize_shifts(batch_df)) as new_shifts:
            upsert_writer.apply(lambda: compute_changes(new_shifts), batch_id)

    fares = events.select("taxi_id", "event_time", "fare")
    return start(fares.writeStream.foreachBatch(write_batch), checkpoint, every)

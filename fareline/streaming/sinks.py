"""Append, overwrite and upsert sinks for writing a stream to a table."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareline.frames import cached
from fareline.session import default_settings
from fareline.sources import files
from fareline.sources.tables import Table
from fareline.sources.versions import KeyedTable, VersionedTable

Transform = Callable[[DataFrame], DataFrame]

REMOVED = "removed"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changelog, and skip the lookup before each write.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Store state in RocksDB instead of on the heap for queries started in this context."""
    return default_settings(spark, _ROCKSDB_STATE_CONF)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_append_sink(
    df: DataFrame, table: Table, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append a stream's rows exactly once, using the metadata log of Spark's file sink."""
    writer = df.select(*table.columns).writeStream.format(table.file_format)
    return start(writer.option("path", table.path), checkpoint, every)


def start_overwrite_sink(
    agg_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    every: str | None,
    transform: Transform | None = None,
) -> StreamingQuery:
    """Overwrite the table with a small aggregate after each batch, applying any ``transform``."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.overwrite(
            (transform(batch_df) if transform else batch_df).select(*table.columns)
        )

    return start(
        agg_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        checkpoint,
        every,
    )


class UpsertWriter:
    """Applies batches of changes to a keyed table, rewriting only the affected partitions.

    Plain files have no transactions, so the new partition contents are fully staged before any
    partition is replaced. A batch retried after a crash publishes its staged copy, so it neither
    loses existing rows nor applies its changes twice.
    """

    def __init__(self, table: Table, keys: Sequence[str], checkpoint: str) -> None:
        self.table = table
        self.keys = list(keys)
        self.staged = Table(
            table.spark, f"{checkpoint}/staged", {**table.columns, REMOVED: "boolean"}
        )

    def apply(self, compute_changes: Callable[[], DataFrame], batch_id: int) -> None:
        """Upsert the changed rows by key, and delete those with ``removed`` set.

        ``compute_changes`` is skipped if an earlier attempt already staged this batch, because
        that attempt may have partially overwritten the table the changes are derived from.
        """
        marker_path = f"{self.staged.path}/_batch-{batch_id}"
        if not files.exists(self.table.spark, marker_path):
            self._stage(compute_changes())
            files.write_marker(self.table.spark, marker_path)
        self._publish()

    def _stage(self, changes: DataFrame) -> None:
        if REMOVED not in changes.columns:
            changes = changes.withColumn(REMOVED, F.lit(False))
        with cached(changes.select(*self.staged.columns)) as changed:
            if self.table.partition_by:
                existing = self.table.read_partitions(self.table.partitions_of(changed))
            else:
                existing = self.table.read_or_empty()
            unchanged = existing.join(changed, self.keys, "left_anti")
            self.staged.start_over(
                unchanged.withColumn(REMOVED, F.lit(False)).unionByName(changed)
            )

    def _publish(self) -> None:
        staged = self.staged.read()
        active_rows = staged.filter(~F.col(REMOVED)).drop(REMOVED)
        if self.table.partition_by:
            self.table.replace_partitions(self.table.partitions_of(staged), active_rows)
        else:
            self.table.overwrite(active_rows)


def start_upsert_sink(
    agg_df: DataFrame, table: KeyedTable, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each batch, keeping state on disk in RocksDB."""
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    with use_rocksdb_state_store(agg_df.sparkSession):
        return start(writer, checkpoint, every)

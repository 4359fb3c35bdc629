"""Compaction of the small files that the consumer writes to the archive with each micro-batch."""

from collections import Counter
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small, empty_frame, literal_frame
from fareline.functions.numbers import coalesce_zero
from fareline.schemas import MESSAGE_KEY
from fareline.sources import files
from fareline.sources.live import RECEIPT_DATE_FIELDS, archive_table
from fareline.sources.tables import Table

TARGET_FILE_BYTES = 256 * 2**20

_COMPACTION_REPORT_SCHEMA = {
    "day": "date",
    "closed": "boolean",
    "files_before": "bigint",
    "files_after": "bigint",
}


def _parse_partition_date(partition: str) -> list[int]:
    return [int(segment.partition("=")[2]) for segment in partition.split("/")]


def _count_files_by_partition(archive: Table) -> Counter[str]:
    """Count the data files in each date partition, excluding messages with no receipt timestamp."""
    data_files = archive.data_files(
        ["/".join(f"{name}=[0-9]*" for name in RECEIPT_DATE_FIELDS)]
    )
    return Counter(file.rpartition("/")[0] for file in data_files)


def _publish(staging_table: Table, archive: Table) -> None:
    staged_df = staging_table.read()
    compacted_df = staged_df.repartition(*RECEIPT_DATE_FIELDS, "file_no").drop(
        "file_no"
    )
    archive.replace_partitions(archive.partitions_of(staged_df), compacted_df)
    staging_table.start_over(empty_frame(staging_table.spark, staging_table.columns))


def compact_archive(
    spark: SparkSession,
    archive_dir: str,
    first_open_day: date,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the partitions before ``first_open_day`` that have too many files for their size.

    Messages are first copied to a staging table next to the archive, so a rerun can complete an
    interrupted compaction. Run this only while the consumer is stopped. Returns the file counts
    before and after for every day, compacted or not.
    """
    archive = archive_table(spark, archive_dir.rstrip("/"))
    staging_table = Table(
        spark, f"{archive.path}-compacting", {**archive.columns, "file_no": "bigint"}
    )
    if archive.torn_partitions():
        _publish(staging_table, archive)

    counts_before = _count_files_by_partition(archive)
    days = {
        partition: date(*_parse_partition_date(partition))
        for partition in counts_before
    }
    target_counts = {
        partition: max(
            ceil(files.size(spark, f"{archive.path}/{partition}") / target_bytes), 1
        )
        for partition, day in days.items()
        if day < first_open_day
    }
    if to_compact := [
        partition
        for partition in target_counts
        if target_counts[partition] < counts_before[partition]
    ]:
        plan = [
            (*_parse_partition_date(partition), target_counts[partition])
            for partition in to_compact
        ]
        plan_df = literal_frame(spark, plan, {**RECEIPT_DATE_FIELDS, "files": "bigint"})
        messages = archive.read_partitions(to_compact).join(
            broadcast_if_small(plan_df, len(plan)), list(RECEIPT_DATE_FIELDS)
        )
        file_no = F.pmod(F.xxhash64(*MESSAGE_KEY), "files")
        staging_table.start_over(
            messages.select(*archive.columns, file_no.alias("file_no"))
        )
        _publish(staging_table, archive)

    counts_after = _count_files_by_partition(archive)
    report = [
        (day, day < first_open_day, counts_before[partition], counts_after[partition])
        for partition, day in days.items()
    ]
    return literal_frame(spark, sorted(report), _COMPACTION_REPORT_SCHEMA)


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Count messages, null payloads and payload bytes per day. Compaction must preserve these totals."""
    dated_df = archive_df.select(
        F.make_date(*RECEIPT_DATE_FIELDS).alias("day"), "payload"
    )
    return dated_df.groupBy("day").agg(
        F.count("*").alias("nb_messages"),
        F.count_if(F.isnull("payload")).alias("null_payloads"),
        coalesce_zero(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
    )

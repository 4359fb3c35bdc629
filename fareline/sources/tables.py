"""File-based tables, accessed through Spark's built-in readers and writers.

Plain files have no transactions, so an in-progress write leaves a marker in the table's folder.
It distinguishes a table left partially written by a crash from an intact or never-written one.
"""

import json
import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import (
    MAX_BROADCAST_ROWS,
    empty_frame,
    literal_frame,
    union_by_name,
)
from fareline.schemas import Columns, to_ddl
from fareline.session import default_settings
from fareline.sources import files
from fareline.sources.scratch import workspace

SUCCESS_MARKER = "_SUCCESS"
_STREAM_METADATA_DIR = "_spark_metadata"
_WRITE_IN_PROGRESS_MARKER = "_writing"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# Options that make the text formats round-trip exactly. With a null sentinel that never occurs in
# the data, an empty CSV field reads as null and a quoted one as an empty string.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_READ_OPTIONS = {
    "parquet": {},
    "json": {**_JSON_OPTIONS, "mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": "\uffff",
    },
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": _JSON_OPTIONS,
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class MissingTableError(FileNotFoundError):
    """A table was never written, or its last full write did not finish."""


class PartialWriteError(MissingTableError):
    """A write was interrupted after it had started overwriting existing data."""


@dataclass(frozen=True)
class Table:
    """A file-based table, defined by its path, schema and partitioning.

    Attributes:
        columns: The declared schema, including partition columns.
        extensible: Whether files may have extra columns, which are discovered by schema merging.
        gather: Whether to rebalance by the partition columns before a write. This produces fewer,
            evenly sized files and splits a skewed partition across tasks. The shuffle is not worth
            its cost when a write touches only a few partitions.
        finish: A final transform before the write, for columns that would only inflate that shuffle.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    extensible: bool = False
    gather: bool = True
    finish: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The name of the table's folder."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table has a success marker or streaming log, and no partial write."""
        marker_glob = f"{self.path}/{{{SUCCESS_MARKER},{_STREAM_METADATA_DIR}}}"
        return files.exists(self.spark, marker_glob) and not self.torn_partitions()

    def torn_partitions(self) -> list[str]:
        """Return the target partitions of an incomplete overwrite, if it changed any of their files."""
        write_state = self._note()
        changed = "files" in write_state and write_state["files"] != self._fingerprint(
            write_state["partitions"]
        )
        return write_state["partitions"] if changed else []

    def require_intact(self) -> None:
        """Raise ``PartialWriteError`` unless the table is complete or has never been fully written."""
        if (
            files.exists(self.spark, self.path)
            and "new" not in self._note()
            and not self.exists()
        ):
            raise PartialWriteError(
                f"{self.path} is half written; run the job that replaces it again"
            )

    def read(self, all_columns: bool = False) -> DataFrame:
        """Read the declared columns and, with ``all_columns``, an extensible table's extra columns."""
        if not self.exists():
            raise MissingTableError(f"no complete table at {self.path}")
        return self._load([self.path], all_columns)

    def read_or_empty(self) -> DataFrame:
        """Read the table, treating a never-written one as empty. A partial overwrite still raises."""
        if self.exists():
            return self.read()
        self.require_intact()
        return empty_frame(self.spark, self.columns)

    def data_files(self, partitions: Collection[str] | None = None) -> list[str]:
        """The data files of some or all partitions, such as ``day=2024-01-31/part-0.parquet``."""
        partition_globs = ",".join(
            [self._any_partition()] if partitions is None else partitions
        )
        paths = files.glob_paths(
            self.spark, f"{self.path}/{{{partition_globs}}}/part-*"
        )
        return [
            "/".join(path.split("/")[-len(self.partition_by) - 1 :]) for path in paths
        ]

    def stored_partitions(self) -> list[str]:
        """List the partitions that contain data files, without reading them."""
        return sorted({file.rpartition("/")[0] for file in self.data_files()})

    def rows_by_partition(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` by partition path, such as ``day=2024-01-31``.

        Intended for date partitions, whose cardinality does not grow with the row count.
        """
        template = "/".join(f"{name}=%s" for name in self.partition_by)
        partition_cols = [F.col(name).cast("string") for name in self.partition_by]
        counts_df = (
            df.groupBy(*self.partition_by).count().select("count", *partition_cols)
        )
        return {
            template % tuple(values): count for count, *values in counts_df.collect()
        }

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the partitions that ``df`` would be written to."""
        return sorted(self.rows_by_partition(df))

    def partition_values(self) -> DataFrame:
        """Return one row of values per stored partition, parsed from the folder names alone."""
        folders = files.glob_paths(self.spark, f"{self.path}/{self._any_partition()}")
        rows = [self._values_in(folder) for folder in folders]
        columns = {name: self.columns[name] for name in self.partition_by}
        return literal_frame(self.spark, rows, columns)

    def read_partitions(
        self, partitions: Collection[str], all_columns: bool = False
    ) -> DataFrame:
        """Read any data in the given partitions, without listing the rest of the table."""
        self.require_intact()
        pattern = f"{self.path}/{{{','.join(partitions)}}}"
        if partitions and files.exists(self.spark, f"{pattern}/part-*"):
            return self._load(files.glob_paths(self.spark, pattern), all_columns)
        return empty_frame(self.spark, self.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data stays readable until all new rows are written."""
        if not self.exists():
            self.start_over(df)
        elif self.partition_by:
            self.replace_partitions([self._any_partition()], df)
        else:
            with workspace(self.spark) as materialize:
                self.start_over(materialize(df))

    def start_over(self, df: DataFrame) -> None:
        """Overwrite the table without staging. Existing data is lost even if the write fails."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, once all its rows are written."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def mark_complete(self) -> None:
        """Write the success marker, so a table written partition by partition becomes readable."""
        files.write_marker(self.spark, f"{self.path}/{SUCCESS_MARKER}")

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Replace the given partitions with ``df``, dropping any that receive no rows.

        This also recovers the table from an interrupted overwrite of the same partitions.
        """
        incomplete = self.torn_partitions()
        with self._writing(
            mending=bool(incomplete) and set(incomplete) <= set(partitions)
        ) as is_new:
            if not is_new and not incomplete:
                self._leave_note(
                    partitions=list(partitions), files=self._fingerprint(partitions)
                )
            files_before = set(self.data_files(partitions))
            self.overwrite_partitions(df)
            stale_files = files_before.intersection(self.data_files(partitions))
            for stale_partition in sorted(
                {file.rpartition("/")[0] for file in stale_files}
            ):
                self._empty_partition(stale_partition)
            self.mark_complete()
            self._leave_note()

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files. Raises on a partially overwritten table."""
        with self._writing():
            self._write(df, "append")

    def missing_rows(
        self, df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` that are not yet in their target partitions.

        ``df`` must be deduplicated and is scanned three times. Rows are matched on non-null
        ``keys`` if given, otherwise on all columns. The full-row comparison is null-safe and
        treats a column missing from one side as null.
        """
        existing_df = self._lookalikes(df, keys)
        if keys:
            return df.join(existing_df, list(keys), "left_anti")
        df = union_by_name([df, existing_df.limit(0)])
        return df.exceptAll(union_by_name([df.limit(0), existing_df]))

    def append_missing(self, df: DataFrame, keys: Sequence[str] | None = None) -> None:
        """Append only the rows not already in the table. Safe to retry after an interruption."""
        if not files.exists(self.spark, f"{self.path}/{self._any_partition()}"):
            self.append(df)
            return
        with workspace(self.spark) as materialize:
            self.append(self.missing_rows(materialize(df), keys))

    def _lookalikes(self, df: DataFrame, keys: Sequence[str] | None) -> DataFrame:
        """Return the stored rows that are candidate duplicates of rows in ``df``.

        The partitions with the fewest incoming rows are prefiltered by a broadcast semi join on
        row hashes, up to ``MAX_BROADCAST_ROWS`` incoming rows in total. This avoids shuffling
        entire date partitions for a few late rows.
        """
        counts = self.rows_by_partition(df)
        partitions = sorted(counts, key=counts.get)
        num_sparse = sum(
            total <= MAX_BROADCAST_ROWS for total in accumulate(sorted(counts.values()))
        )
        sparse_df, dense_df = (
            self.read_partitions(group, all_columns=not keys)
            for group in (partitions[:num_sparse], partitions[num_sparse:])
        )
        partition_path = F.concat_ws(
            "/", *(F.concat_ws("=", F.lit(name), name) for name in self.partition_by)
        )
        row_hash = F.xxhash64(*(keys or self.columns))
        hashes = df.filter(partition_path.isin(partitions[:num_sparse])).select(
            row_hash.alias("_hash")
        )
        sparse_df = sparse_df.join(
            F.broadcast(hashes), row_hash == hashes["_hash"], "left_semi"
        )
        return union_by_name([sparse_df, dense_df])

    @contextmanager
    def _writing(self, mending: bool = False) -> Iterator[bool]:
        """Guard a write and yield whether the table is new.

        Raises on a partially overwritten table unless ``mending`` is set. A new table is flagged
        in the write marker, since it has no data to lose.
        """
        is_new = not mending and not self.exists()
        if is_new:
            self.require_intact()
            self._leave_note(new=True)
        elif not mending and self._note():
            # Clear the stale marker from a write that failed before changing any data.
            self._leave_note()
        yield is_new
        if is_new:
            self._leave_note()

    def _note(self) -> dict:
        return json.loads(
            files.read_marker(self.spark, f"{self.path}/{_WRITE_IN_PROGRESS_MARKER}")
            or "{}"
        )

    def _leave_note(self, **state: object) -> None:
        files.write_marker(
            self.spark,
            f"{self.path}/{_WRITE_IN_PROGRESS_MARKER}",
            json.dumps(state) if state else "",
        )

    def _fingerprint(self, partitions: Collection[str]) -> str:
        return sha256(" ".join(self.data_files(partitions)).encode()).hexdigest()

    def _any_partition(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)

    def _load(self, folders: list[str], all_columns: bool = False) -> DataFrame:
        df = self._scan(folders, merge_schemas=all_columns and self.extensible)
        extra_cols = [f"`{name}`" for name in df.columns if name not in self.columns]
        return df.select(*self.columns, *extra_cols)

    def _scan(self, folders: list[str], merge_schemas: bool = False) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(
            **_READ_OPTIONS[self.file_format]
        )
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        if merge_schemas:
            reader = reader.option("mergeSchema", "true")
        else:
            reader = reader.schema(to_ddl(self.columns))
        # Cap the listing parallelism, or Spark would launch one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return reader.load(folders)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        settings = {}
        if self.partition_by and self.gather:
            df = df.hint("rebalance", *self.partition_by)
            # Each file has a fixed overhead, so many small partitions still benefit from several tasks.
            settings[_MIN_PARTITION_SIZE_KEY] = "1k"
        if self.finish:
            df = self.finish(df)
        writer = (
            df.write.format(self.file_format)
            .mode(mode)
            .partitionBy(*self.partition_by)
            .options(**_WRITE_OPTIONS[self.file_format], **options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            # With a shared attempt ID, the commit would also publish files left by a crashed write.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        )
        with default_settings(df.sparkSession, settings):
            writer.save(self.path)

    def _values_in(self, folder: str) -> list[str]:
        return [
            segment.partition("=")[2]
            for segment in folder.split("/")[-len(self.partition_by) :]
        ]

    def _empty_partition(self, partition: str) -> None:
        values = zip(self.partition_by, self._values_in(partition), strict=True)
        spec = ", ".join(f"{name} = '{value}'" for name, value in values)
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({spec}) SELECT * FROM {{nothing}}",
            table=self._scan([self.path]),
            nothing=empty_frame(self.spark, self.columns).drop(*self.partition_by),
        )

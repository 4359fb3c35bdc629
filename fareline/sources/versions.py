"""Versioned tables that stay readable while streaming queries update them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources import files
from fareline.sources.tables import MissingTableError, Table

RETAINED_VERSIONS = 8

_VERSION_PREFIX = "_version-"
_BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class VersionedTable(Table):
    """A table written as full snapshots to a rotating set of folders.

    A version's marker is written after its data, so readers see the latest committed version. A
    read must finish before ``RETAINED_VERSIONS - 1`` more versions are written.
    """

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest() >= 0

    def require_intact(self) -> None:
        """Do nothing, since a failed write only affects a version that is not being read."""

    def read(self, all_columns: bool = False) -> DataFrame:
        """Read the latest version."""
        if (version := self._newest()) < 0:
            raise MissingTableError(f"no complete table at {self.path}")
        return self._folder(version).read(all_columns)

    def overwrite(self, df: DataFrame) -> None:
        """Write a new version, overwriting the oldest one."""
        version = self._newest() + 1
        version_table = self._folder(version)
        version_table.start_over(df)
        files.write_marker(
            self.spark, f"{version_table.path}/{_VERSION_PREFIX}{version}"
        )

    def _newest(self) -> int:
        markers = files.glob_paths(self.spark, f"{self.path}/slot-*/{_VERSION_PREFIX}*")
        return max(
            (int(marker.rpartition(_VERSION_PREFIX)[2]) for marker in markers),
            default=-1,
        )

    def _folder(self, version: int) -> Table:
        return Table(
            self.spark, f"{self.path}/slot-{version % RETAINED_VERSIONS}", self.columns
        )


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Reads return each key's row from the latest batch containing it. Once more than
    ``compact_after`` batches have accumulated, they are compacted into a new version.
    """

    keys: tuple[str, ...] = ()
    compact_after: int = 100

    def read(self, all_columns: bool = False) -> DataFrame:
        """Read the latest row for each key."""
        latest_row = F.max_by(F.struct(*self.columns), _BATCH_ID_COLUMN).alias("row")
        return super().read().groupBy(*self.keys).agg(latest_row).select("row.*")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Retrying a batch overwrites its previous attempt."""
        if self.exists():
            version_table = self._folder(self._newest())
            if len(version_table.stored_partitions()) > self.compact_after:
                self.overwrite(self.read().withColumn(_BATCH_ID_COLUMN, F.lit(-1)))
        changes = df.select(*self.columns, F.lit(batch_id).alias(_BATCH_ID_COLUMN))
        if self.exists():
            self._folder(self._newest()).overwrite_partitions(changes)
        else:
            self.overwrite(changes)

    def _folder(self, version: int) -> Table:
        columns = {**self.columns, _BATCH_ID_COLUMN: "bigint"}
        return Table(
            self.spark, super()._folder(version).path, columns, (_BATCH_ID_COLUMN,)
        )

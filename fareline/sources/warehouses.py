"""Warehouse backends for the star schema: a relational database or a folder of Parquet tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.tables import Table


class Warehouse(Protocol):
    """A set of named tables, each written by full overwrite."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace the table with the schema and rows of ``df``."""

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""


@dataclass(frozen=True)
class JdbcWarehouse:
    """A JDBC database, such as PostgreSQL. Its driver JAR must be on the classpath.

    Attributes:
        properties: Connection settings such as ``user`` and ``password``.
        connections: The maximum number of concurrent connections per table write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    rows_per_insert: int = 10_000

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace the table with the schema and rows of ``df``."""
        write_options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_insert),
        }
        df.write.jdbc(
            self.url,
            name,
            mode="overwrite",
            properties={**write_options, **self.properties},
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self.spark.read.jdbc(self.url, name, properties=dict(self.properties))


@dataclass(frozen=True)
class FolderWarehouse:
    """Parquet tables in one folder, for deployments without a database."""

    spark: SparkSession
    folder: str

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace the table with the schema and rows of ``df``."""
        self._table(name).overwrite(df)

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self._table(name).read(all_columns=True)

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", columns={}, extensible=True)

"""Storage backends for a data layer: path-based tables and catalog tables. Jobs accept either.

An overwrite goes to a staging location next to the table and is committed by renaming it to "ready". The old
table is then archived and the new version takes its name. A failed write therefore leaves the table intact,
and the next write recovers from a failure between the renames. Nothing is deleted.
"""

import posixpath
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from surebook.functions.quoting import sql_literal
from surebook.operators.joins import find_new_rows
from surebook.operators.layout import cluster_by_key
from surebook.sources import files

_READY_MARKER = "ready"
# Table formats with native transactional overwrites.
_TRANSACTIONAL_FORMATS = ("delta", "hudi", "iceberg")


@dataclass(frozen=True, kw_only=True)
class Store(ABC):
    """A stored table and its physical layout. Concurrent writers are not supported.

    ``format`` is any data source available to the session. ``cluster_by`` co-locates rows with equal values
    in a few files, so that filters on those columns can skip the other files using their statistics.
    """

    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""
        return self._current(spark)._is_there(spark)

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. Passing ``schema`` avoids a schema inference job."""
        return self._current(spark)._load(spark, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. A failed write leaves the table unchanged."""
        if self.format in _TRANSACTIONAL_FORMATS:
            self._write(df, "overwrite")
        else:
            with self.replacement(df.sparkSession) as staging:
                staging._write(df, "errorifexists")
        return self._load(df.sparkSession, df.schema)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without modifying existing rows, and read back the whole table."""
        self._publish(df.sparkSession)
        self._write(df, "append")
        return self._load(df.sparkSession, df.schema)

    def append_new(
        self, df: DataFrame, key: str, among: Column | str = "true"
    ) -> DataFrame:
        """Append only the distinct rows whose ``key`` is not already in the table, making the append idempotent.

        ``among`` is a predicate that limits the table scan. It must match any previously stored copies of these rows.
        """
        spark = df.sparkSession
        self._publish(spark)
        if not self.exists(spark):
            return self.append(df.distinct())
        return self.append(
            find_new_rows(df, self.read(spark, df.schema).filter(among), key)
        )

    @contextmanager
    def replacement(self, spark: SparkSession) -> Iterator[Self]:
        """Yield a staging store that replaces this one if the block exits without an exception."""
        self._publish(spark)
        staging = self._version(f"draft_{uuid.uuid4().hex}")
        yield staging
        staging._rename(spark, self._version(_READY_MARKER))
        self._publish(spark)

    def superseded(self, spark: SparkSession) -> list[Self]:
        """Return failed staging writes, then archived versions (oldest first), for reading or retention cleanup."""
        return [
            self._version(label)
            for label in sorted(self._version_labels(spark))
            if label != _READY_MARKER
        ]

    def _current(self, spark: SparkSession) -> Self:
        return (
            ready if (ready := self._version(_READY_MARKER))._is_there(spark) else self
        )

    def _publish(self, spark: SparkSession) -> None:
        if (ready := self._current(spark)) is not self:
            if self._is_there(spark):
                self._rename(
                    spark, self._version(f"until_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}")
                )
            ready._rename(spark, self)

    def _write(self, df: DataFrame, mode: str) -> None:
        output_df = (
            cluster_by_key(df, [*self.partition_by, *self.cluster_by])
            if self.cluster_by
            else df
        )
        writer = output_df.write.format(self.format).mode(mode)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by).option(
                "partitionOverwriteMode", "static"
            )
        self._save(df.sparkSession, writer)

    @abstractmethod
    def _is_there(self, spark: SparkSession) -> bool:
        """Return whether this exact location exists, ignoring other versions."""

    @abstractmethod
    def _load(self, spark: SparkSession, schema: StructType | str | None) -> DataFrame:
        """Read from this exact location, ignoring other versions."""

    @abstractmethod
    def _save(self, spark: SparkSession, writer: DataFrameWriter) -> None:
        """Save to this location using the configured writer."""

    @abstractmethod
    def _rename(self, spark: SparkSession, target: Self) -> None:
        """Move the table to an unused location."""

    @abstractmethod
    def _version(self, label: str) -> Self:
        """Return a store with the same layout for the version named ``label``, located next to this one."""

    @abstractmethod
    def _version_labels(self, spark: SparkSession) -> list[str]:
        """Return the labels of all existing versions."""


@dataclass(frozen=True)
class PathTable(Store):
    """A table addressed by its path. Other versions of ``a/gold`` are stored in ``a/_gold.versions``."""

    path: str

    @contextmanager
    def replacement(self, spark: SparkSession) -> Iterator[Self]:
        files.check_replaceable(spark, self.path)
        with super().replacement(spark) as staging:
            yield staging

    def _is_there(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)

    def _load(self, spark: SparkSession, schema: StructType | str | None) -> DataFrame:
        return spark.read.load(self.path, format=self.format, schema=schema)

    def _save(self, spark: SparkSession, writer: DataFrameWriter) -> None:
        writer.save(self.path)

    def _rename(self, spark: SparkSession, target: Self) -> None:
        files.rename(spark, self.path, target.path)
        spark.catalog.refreshByPath(target.path)

    def _version(self, label: str) -> Self:
        parent, name = posixpath.split(self.path.rstrip("/"))
        return replace(self, path=posixpath.join(parent, f"_{name}.versions", label))

    def _version_labels(self, spark: SparkSession) -> list[str]:
        return files.list_folder(spark, self._version("").path)


@dataclass(frozen=True)
class CatalogTable(Store):
    """A table addressed by its name, such as ``catalog.schema.gold``. Other versions are named ``gold__<label>``."""

    name: str

    def _is_there(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def _load(self, spark: SparkSession, schema: StructType | str | None) -> DataFrame:
        return spark.table(self.name)

    def _save(self, spark: SparkSession, writer: DataFrameWriter) -> None:
        if self.partition_by and not self._is_there(spark):
            # Renaming a managed table moves its files, and not every catalog updates the partition locations.
            database = spark.catalog.getDatabase(
                self.name.rpartition(".")[0] or spark.catalog.currentDatabase()
            )
            writer = writer.option("path", f"{database.locationUri}/{uuid.uuid4().hex}")
        writer.saveAsTable(self.name)

    def _rename(self, spark: SparkSession, target: Self) -> None:
        name_without_catalog = ".".join(target.name.split(".")[-2:])
        spark.sql(f"ALTER TABLE {self.name} RENAME TO {name_without_catalog}")

    def _version(self, label: str) -> Self:
        return replace(self, name=f"{self.name}__{label}")

    def _version_labels(self, spark: SparkSession) -> list[str]:
        schema_name, _, prefix = self._version("").name.rpartition(".")
        return [
            table.name[len(prefix) :]
            for table in spark.catalog.listTables(schema_name or None, f"{prefix}*")
        ]


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog schema if it does not exist. A new schema stores its tables under ``location``, if given."""
    location_clause = f"LOCATION {sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({sql_literal(name)}) {location_clause}"
    )

"""The warehouse: Parquet tables and views in Spark's catalog, stored under one location.

Objects are named ``layer.name``, such as ``marts.fact_orders``; each layer is a namespace.

Rows are always written to a new folder, and the table or partition is pointed at that folder once
the write completes. An interrupted job therefore leaves the previous rows readable, a table can be
rewritten from itself, and no job deletes or overwrites a file. Concurrent writes to the same table
are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from starloom.sources.catalog import LAYERS, Catalog
from starloom.sources.definitions import LOAD_ID, Table, View
from starloom.sources.folders import Folder
from starloom.sources.schemas import ddl
from starloom.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Table data is mostly random string ids, which the default codec cannot compress.
_CODEC = "zstd"


class Warehouse:
    """Manages the tables and views stored under one location."""

    def __init__(self, spark: SparkSession, location: str, prefix: str = "") -> None:
        """Open a location and register its existing tables and views in the catalog.

        ``prefix`` is prepended to each namespace, so that several warehouses can share a catalog.
        """
        self.spark = spark
        self.prefix = prefix
        self.location = Folder.at(spark, location)
        self.catalog = Catalog(spark, self.location, prefix)
        for layer in LAYERS:
            for name in self.catalog.known_names(layer):
                try:
                    self.catalog.register(name)
                except AnalysisException as error:
                    # A view over a missing table must not block the job that would repair it.
                    log.warning("%s is not readable: %s", name, error)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage that lasts until the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse").uri,
            f"w{uuid.uuid4().hex[:12]}_",
        )

    def definition(self, name: str) -> Table | View | None:
        """Return the definition published under ``name``, or None if there is none."""
        return self.catalog.definition(name)

    def names(self, layer: str) -> list[str]:
        """List the names of the tables and views published in a layer."""
        return [
            name for name in self.catalog.known_names(layer) if self.definition(name)
        ]

    def table(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        self.catalog.register(name)
        return self.spark.table(self.catalog.qualified(name))

    def read(self, table: Table, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table version, or only the given ``folders``, unaffected by later publishes."""
        paths = table.folders if folders is None else folders
        return self.spark.read.schema(ddl(table.columns)).parquet(*paths)

    def stored(self, name: str) -> Table:
        """Return a table's definition, raising ``LookupError`` if the table does not exist."""
        table = self.definition(name)
        if not isinstance(table, Table):
            raise LookupError(
                f"the warehouse at {self.location.uri} has no table {name}"
            )
        return table

    def snapshot(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, without its partition column."""
        return self.read(self.stored(name))

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> Table:
        """Write data for a table. It is not visible to readers until it is published."""
        folder = self._new_folder(name)
        df.write.parquet(folder.uri, partitionBy=partition_by, compression=_CODEC)
        return _build_table_definition(df, folder, partition_by)

    def write_load(self, name: str, df: DataFrame, load_id: str) -> Table:
        """Like ``write``, but record the data as a single partition identified by ``load_id``."""
        folder = self.write(name, df).folder
        return Table(dict(df.dtypes), folder, LOAD_ID, {load_id: folder})

    def write_split(
        self,
        name: str,
        df: DataFrame,
        is_excluded: Column,
        partition_by: str,
        sort_by: str | None = None,
    ) -> tuple[Table, Table]:
        """Like ``write``, but split the rows into (retained, excluded) tables in one pass."""
        folder = self._new_folder(name)
        partition_columns = ["set_aside", partition_by]
        sort_columns = [*partition_columns, sort_by] if sort_by else partition_columns
        flagged = df.withColumn("set_aside", is_excluded).sortWithinPartitions(
            sort_columns
        )
        flagged.write.parquet(
            folder.uri, partitionBy=partition_columns, compression=_CODEC
        )
        return (
            _build_table_definition(
                df, (folder / "set_aside=false").create(), partition_by
            ),
            _build_table_definition(
                df, (folder / "set_aside=true").create(), partition_by
            ),
        )

    def publish(self, name: str, definition: Table | View) -> None:
        """Create or replace a table or view, and invalidate its cached query results."""
        self._drop_results(name)
        self.catalog.define(name, definition)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or replace a table with ``df``, which may be derived from that same table."""
        self.publish(name, self.write(name, df, partition_by))

    def append(self, name: str, incoming: Table) -> None:
        """Append the loads in ``incoming`` to a table, skipping any that it already contains."""
        table = self.definition(name)
        if table is None:
            self.publish(name, incoming)
            return
        new_loads = {
            load: path
            for load, path in incoming.partitions.items()
            if load not in table.loads
        }
        if new_loads:
            self.publish(name, table.by_load().with_partitions(new_loads))

    def drop(self, name: str) -> None:
        """Drop a table or view if it exists. Its files are not deleted; see ``unused_folders``."""
        if self.definition(name):
            self._drop_results(name)
            self.catalog.define(name, None)

    def reset(self) -> None:
        """Drop all tables and views and reset stream checkpoints. Input files are not modified."""
        for layer in reversed(LAYERS):
            for name in self.names(layer):
                self.drop(name)
        (self.location / "resets").append_record({})

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint location, which changes after each reset."""
        reset_number = (self.location / "resets").last_record_number()
        return (self.location / "streams" / f"{name}-{reset_number}").uri

    def unused_folders(self) -> list[str]:
        """List folders of replaced, dropped or incomplete tables, for retention cleanup."""
        tables = [
            self.definition(name) for layer in LAYERS for name in self.names(layer)
        ]
        depth = self.location.uri.count("/") + 4
        referenced = {
            "/".join(folder.split("/")[:depth])
            for table in tables
            if isinstance(table, Table)
            for folder in (table.folder, *table.folders)
        }
        layers = [self.location / layer for layer in LAYERS]
        table_roots = [layer / name for layer in layers for name in layer.names()]
        version_folders = [
            (root / version).uri for root in table_roots for version in root.names()
        ]
        return [folder for folder in version_folders if folder not in referenced]

    def _new_folder(self, name: str) -> Folder:
        return self.location / name.replace(".", "/") / uuid.uuid4().hex

    def _drop_results(self, table: str) -> None:
        for name in self.catalog.known_names("results"):
            if name.startswith(result_name(table, "")):
                self.drop(name)


def result_name(table: str, query: str) -> str:
    """Return the name of a cached query result, which is dropped when ``table`` changes."""
    return f"results.{table.replace('.', '_')}__{query}"


def _build_table_definition(
    df: DataFrame, folder: Folder, partition_by: str | None
) -> Table:
    columns = {name: data_type for name, data_type in df.dtypes if name != partition_by}
    if not partition_by:
        return Table(columns, folder.uri)
    partitions = {
        unquote(name.partition("=")[2]): (folder / name).uri for name in folder.names()
    }
    return Table(columns, folder.uri, partition_by, partitions)

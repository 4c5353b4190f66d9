"""Register warehouse tables and views in the Spark catalog, with or without a metastore.

Each definition is stored alongside the data as a numbered revision, and each catalog object records
its current revision in a table property. This lets any session sync its catalog, whether it is
empty, stale after another job's changes, or partially updated by an interrupted job.
"""

from __future__ import annotations

from dataclasses import asdict
from threading import Lock

from pyspark.sql import SparkSession

from starloom.sources.definitions import Table, View
from starloom.sources.folders import Folder
from starloom.sources.schemas import ddl

LAYERS = ("raw", "quarantine", "staging", "marts", "results", "state")

_REVISION_PROPERTY = "starloom.definition"


class Catalog:
    """Versioned table and view definitions under one location. Objects are named ``layer.name``."""

    def __init__(self, spark: SparkSession, location: Folder, prefix: str) -> None:
        self._spark = spark
        self._location = location
        self._namespaces = {layer: f"`{prefix}{layer}`" for layer in LAYERS}
        self._created_layers: set[str] = set()
        self._registered: dict[str, int] = {}
        self._locks: dict[str, Lock] = {}

    def qualified(self, name: str) -> str:
        """Return the object's qualified SQL identifier."""
        layer, short_name = name.split(".")
        return f"{self._namespaces[layer]}.`{short_name}`"

    def definition(self, name: str) -> Table | View | None:
        """Return the object's latest definition, or None if it was dropped or never created."""
        return self._load(name, self._revisions(name).last_record_number())

    def known_names(self, layer: str) -> list[str]:
        """List the names of all objects in a layer, including dropped ones."""
        return [f"{layer}.{name}" for name in self._revisions(layer).names()]

    def define(self, name: str, definition: Table | View | None) -> None:
        """Create or replace an object, or drop it if ``definition`` is None."""
        self._revisions(name).append_record(definition and asdict(definition))
        self.register(name)

    def register(self, name: str) -> None:
        """Sync an object in the Spark catalog to its latest revision."""
        with self._locks.setdefault(name, Lock()):
            latest = self._revisions(name).last_record_number()
            if latest == self._registered.get(name, 0):
                return
            self._create_namespace(name.split(".")[0])
            for statement in self._statements(name, self._shown_revision(name), latest):
                self._spark.sql(statement)
            self._registered[name] = latest

    def _statements(self, name: str, current: int, latest: int) -> list[str]:
        if current == latest:
            return []
        target = self.qualified(name)
        old = self._load(name, current)
        new = self._load(name, latest)
        if new is None:
            return [
                f"DROP {'VIEW' if isinstance(old, View) else 'TABLE'} IF EXISTS {target}"
            ]
        if isinstance(new, View):
            query = new.query.format(**self._namespaces)
            return [
                f"CREATE OR REPLACE VIEW {target} {self._stamp(name, latest)} AS {query}"
            ]
        return [
            *_build_table_ddl(target, old, new, self._stamp(name, 0)),
            f"ALTER TABLE {target} SET {self._stamp(name, latest)}",
        ]

    def _revisions(self, name: str) -> Folder:
        return self._location / "definitions" / name.replace(".", "/")

    def _load(self, name: str, revision: int) -> Table | View | None:
        fields = self._revisions(name).record(revision)
        if fields is None:
            return None
        return View(**fields) if "query" in fields else Table(**fields)

    def _create_namespace(self, layer: str) -> None:
        if layer not in self._created_layers:
            namespace = self._namespaces[layer]
            folder = _to_sql_literal((self._location / layer).uri)
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {folder}"
            )
            self._created_layers.add(layer)

    def _stamp(self, name: str, revision: int) -> str:
        path = f"{self._revisions(name).uri}/{revision}"
        return f"TBLPROPERTIES ('{_REVISION_PROPERTY}' = {_to_sql_literal(path)})"

    def _shown_revision(self, name: str) -> int:
        target = self.qualified(name)
        if not self._spark.catalog.tableExists(target):
            return 0
        prop_row = self._spark.sql(
            f"SHOW TBLPROPERTIES {target} ('{_REVISION_PROPERTY}')"
        ).first()
        folder, _, revision = prop_row.value.rpartition("/")
        if folder != self._revisions(name).uri:
            raise ValueError(
                f"{target} is not part of {self._location.uri}; use another prefix"
            )
        return int(revision)


def _build_table_ddl(
    target: str, old: Table | None, new: Table, properties: str
) -> list[str]:
    """Build idempotent DDL statements that migrate a table from ``old`` to ``new``.

    If the schema and partitioning are unchanged, the table is altered in place so it stays
    available to readers. ``properties`` is the TBLPROPERTIES clause used when creating the table.
    """
    alter = f"ALTER TABLE {target}"
    location = f"LOCATION {_to_sql_literal(new.folder)}"
    if old is None or _build_schema_clause(old) != _build_schema_clause(new):
        create = (
            f"CREATE TABLE {target} {_build_schema_clause(new)} {location} {properties}"
        )
        statements, existing = [f"DROP TABLE IF EXISTS {target}", create], {}
    else:
        statements = [f"{alter} SET {location}"] if old.folder != new.folder else []
        existing = old.partitions

    def format_partition(value: str) -> str:
        return f"PARTITION ({new.partition_by} = {_to_sql_literal(value)})"

    added = []
    for value, folder in new.partitions.items():
        if value not in existing:
            added.append(
                f"{format_partition(value)} LOCATION {_to_sql_literal(folder)}"
            )
        elif existing[value] != folder:
            statements.append(
                f"{alter} {format_partition(value)} SET LOCATION {_to_sql_literal(folder)}"
            )
    if added:
        statements.append(f"{alter} ADD IF NOT EXISTS {' '.join(added)}")
    if dropped := [
        format_partition(value) for value in existing if value not in new.partitions
    ]:
        statements.append(f"{alter} DROP IF EXISTS {', '.join(dropped)}")
    return statements


def _build_schema_clause(table: Table) -> str:
    partitioning = (
        f" PARTITIONED BY ({table.partition_by} STRING)" if table.partition_by else ""
    )
    return f"({ddl(table.columns)}) USING parquet{partitioning}"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

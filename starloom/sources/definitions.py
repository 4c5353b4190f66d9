"""Definitions of warehouse tables and views."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

# Append-only tables have one partition per load.
LOAD_ID = "load_id"
INITIAL_LOAD = "initial"


@dataclass(frozen=True)
class View:
    """A persistent view. Query placeholders such as ``{raw}`` resolve to layer namespaces."""

    query: str


@dataclass(frozen=True)
class Table:
    """An external Parquet table stored in ``folder``, or in one folder per partition.

    ``applied`` lists the inputs already processed into the table. It is committed together with
    the data, so a restarted job can tell which work is complete. ``cluster_by`` is an optional
    clustering column; writers keep its value ranges from overlapping across files.
    """

    columns: dict[str, str]
    folder: str
    partition_by: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    applied: list[str] = field(default_factory=list)
    cluster_by: str | None = None

    @property
    def folders(self) -> list[str]:
        """The folders that contain the data files."""
        return list(self.partitions.values()) if self.partition_by else [self.folder]

    @property
    def loads(self) -> list[str]:
        """All load IDs, including compacted loads. Empty unless partitioned by load."""
        return [*self.partitions, *self.applied] if self.partition_by == LOAD_ID else []

    @property
    def initial_folders(self) -> list[str]:
        """The data folders from the initial load, before any appends."""
        loads = self.by_load().partitions
        return [
            folder
            for load_id, folder in loads.items()
            if load_id.startswith(INITIAL_LOAD)
        ]

    def select(self, columns: Iterable[str]) -> Table:
        """Return a copy projected to ``columns``, backed by the same files."""
        return replace(self, columns={name: self.columns[name] for name in columns})

    def reflecting(self, inputs: Iterable[str]) -> Table:
        """Return a copy with ``applied`` set to ``inputs``."""
        return replace(self, applied=list(inputs))

    def with_partitions(
        self, added: dict[str, str], replacing: Iterable[str] = ()
    ) -> Table:
        """Return a copy that drops the partitions in ``replacing`` and merges in ``added``."""
        dropped = set(replacing)
        retained = {
            value: path
            for value, path in self.partitions.items()
            if value not in dropped
        }
        return replace(self, partitions=retained | added)

    def by_load(self) -> Table:
        """Return this table partitioned by load, mapping its folders to initial loads if needed."""
        if self.partition_by == LOAD_ID:
            return self
        loads = {
            f"{INITIAL_LOAD}-{index}": folder
            for index, folder in enumerate(self.folders)
        }
        return replace(self, partition_by=LOAD_ID, partitions=loads)

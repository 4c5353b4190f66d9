"""Track the fact table's inputs so that maintenance jobs know what has already been applied."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from starloom.operators.marts import FACT
from starloom.sources.definitions import Table
from starloom.sources.warehouse import Warehouse

# Raw source tables of the fact table.
FACT_SOURCES = ("orders", "order_items")

_LATEST_ONLY = "latest versions only"
_AHEAD = "ahead "
_APPENDED = "appended "


@dataclass(frozen=True)
class Provenance:
    """Record of the raw ``loads`` applied to the fact table.

    ``latest_only`` marks a merged table, which keeps only the latest version of each order.
    ``appended`` holds the loads applied before the first merge, which never supersede other rows.
    ``ahead`` holds the date ranges that were backfilled with rows from loads not yet in ``loads``.
    """

    loads: frozenset[str] = frozenset()
    latest_only: bool = False
    ahead: frozenset[tuple[date, date]] = frozenset()
    appended: frozenset[str] = frozenset()

    @classmethod
    def of(cls, warehouse: Warehouse) -> Provenance:
        """Read the fact table's provenance.

        ``loads`` is empty if the table is missing or was not built from the current raw tables.
        """
        fact_table = warehouse.definition(FACT)
        entries = frozenset(fact_table.applied if fact_table else ())
        range_entries = {entry for entry in entries if entry.startswith(_AHEAD)}
        appended_entries = {entry for entry in entries if entry.startswith(_APPENDED)}
        recorded_loads = entries - range_entries - appended_entries - {_LATEST_ONLY}
        loads = (
            recorded_loads
            if recorded_loads <= get_source_loads(warehouse)
            else frozenset()
        )
        return cls(
            loads,
            _LATEST_ONLY in entries,
            frozenset(
                tuple(map(date.fromisoformat, entry.split()[1:]))
                for entry in range_entries
            ),
            frozenset(load for load in loads if _APPENDED + load in appended_entries),
        )

    def publish(self, warehouse: Warehouse, fact_table: Table) -> None:
        """Atomically publish a written fact table together with this provenance."""
        range_entries = [f"{_AHEAD}{start} {end}" for start, end in self.ahead]
        flags = [_LATEST_ONLY] if self.latest_only else []
        load_entries = [*self.loads, *(_APPENDED + load for load in self.appended)]
        warehouse.publish(
            FACT, fact_table.reflecting(sorted([*load_entries, *range_entries, *flags]))
        )


def get_load_references(folder: str) -> tuple[str, ...]:
    """Return the provenance entries that can reference a raw load's folder."""
    return folder, _APPENDED + folder


def get_source_loads(warehouse: Warehouse) -> frozenset[str]:
    """Return the folders of all raw order and order item loads."""
    return frozenset(
        folder
        for name in FACT_SOURCES
        for folder in warehouse.stored(f"raw.{name}").folders
    )


def resolve_rebuild_provenance(
    warehouse: Warehouse, loads: frozenset[str]
) -> Provenance:
    """Return the provenance of a rebuild that started from ``loads``.

    If another job appended a load concurrently, the rebuild may or may not have read it, so no
    loads are recorded.
    """
    return Provenance(loads if loads == get_source_loads(warehouse) else frozenset())

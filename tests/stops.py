"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from starloom.sources.definitions import Table, View
from starloom.sources.warehouse import Warehouse


class Stopped(Exception):
    """Raised to simulate a job crash."""


class FaultInjectingWarehouse(Warehouse):
    """Opens an existing warehouse, raising ``Stopped`` just before or after publishing ``name``."""

    def __init__(self, warehouse: Warehouse, name: str, after: bool = False) -> None:
        super().__init__(warehouse.spark, warehouse.location.uri, warehouse.prefix)
        self._name, self._after = name, after

    def publish(self, name: str, definition: Table | View) -> None:
        if name != self._name or self._after:
            super().publish(name, definition)
        if name == self._name:
            raise Stopped(name)

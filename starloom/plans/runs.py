"""Track the task states of a run, persisted in the warehouse to survive process restarts."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from time import monotonic, sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.quality.gates import QualityGateFailed
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Retry a failed task once, after two minutes.
RETRIES = 1
RETRY_DELAY_SECONDS = 120.0

_EVENT_SCHEMA = """
    run_id string, task string, sequence int, status string, attempts int, metric bigint,
    recorded_at timestamp, duration_seconds double, error string"""


class RunFailed(RuntimeError):
    """Raised when tasks fail after all retries. The message lists each task and its error."""


class Run:
    """A single job run. Passing the ID of a previous run resumes it."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        retry_delay: float = RETRY_DELAY_SECONDS,
    ) -> None:
        self.run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.run_id):
            raise ValueError(
                f"a run id consists of letters, digits and _.- but got {run_id!r}"
            )
        self._warehouse = warehouse
        self._retry_delay = retry_delay
        self._folder = warehouse.location / "runs" / self.run_id

    def perform(
        self, task: str, task_fn: Callable[[], int | None], after: Iterable[str] = ()
    ) -> None:
        """Execute a task and record its status and metric, unless it already succeeded in this run.

        The task is skipped if any upstream task in ``after`` has not succeeded.
        """
        if self.status(task) == "success":
            return
        if any(self.status(upstream) != "success" for upstream in after):
            self._record(task, "skipped")
            return
        for retries_left in range(RETRIES, -1, -1):
            if self._attempt(task, task_fn):
                return
            if retries_left:
                sleep(self._retry_delay)

    def status(self, task: str) -> str | None:
        """Return 'running', 'success', 'failed' or 'skipped', or None if the task is still pending."""
        return self._last_event(task).get("status")

    def raise_on_failure(self) -> None:
        """Raise ``RunFailed`` if any task has failed."""
        events = [self._last_event(task) for task in self._folder.names()]
        if errors := [
            f"{event['task']}: {event['error']}" for event in events if "error" in event
        ]:
            raise RunFailed(f"run {self.run_id} failed. " + "; ".join(errors))

    def tasks(self) -> DataFrame:
        """Return the ``run_history`` rows for this run."""
        return _read_task_states(self._warehouse, self._folder.create().uri)

    def _attempt(self, task: str, task_fn: Callable[[], int | None]) -> bool:
        self._record(task, "running")
        start_time = monotonic()
        try:
            status, details = "success", {"metric": task_fn()}
        except QualityGateFailed as exc:
            status, details = "failed", {"metric": exc.metric, "error": str(exc)}
        except Exception as exc:
            log.exception("run %s: %s raised an error", self.run_id, task)
            status, details = "failed", {"error": f"{type(exc).__name__}: {exc}"}
        self._record(task, status, duration_seconds=monotonic() - start_time, **details)
        return status == "success"

    def _last_event(self, task: str) -> dict:
        task_folder = self._folder / task
        return task_folder.record(task_folder.last_record_number()) or {}

    def _record(self, task: str, status: str, **details: object) -> None:
        last_event = self._last_event(task)
        event = {
            "run_id": self.run_id,
            "task": task,
            "sequence": last_event.get("sequence", 0) + 1,
            "status": status,
            "attempts": last_event.get("attempts", 0) + (status == "running"),
            "recorded_at": datetime.now(timezone.utc).isoformat(),
            **details,
        }
        (self._folder / task).append_record(event)
        log.info("run %s: %s %s %s", self.run_id, task, status, details or "")


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return the latest state per run and task, with its attempts, metric, duration and error."""
    return _read_task_states(warehouse, (warehouse.location / "runs").create().uri)


def _read_task_states(warehouse: Warehouse, folder: str) -> DataFrame:
    events_df = warehouse.spark.read.json(
        folder, schema=_EVENT_SCHEMA, recursiveFileLookup=True
    )
    latest_df = events_df.groupBy("run_id", "task").agg(
        expr("max_by(struct(*), sequence) AS event")
    )
    return latest_df.select("event.*").drop("sequence")

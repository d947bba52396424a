"""State shared between jobs: the run history and the backup success marker."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from fallowkeep.sources.scratch import scratch_scope
from fallowkeep.sources.store import Store

log = logging.getLogger("fallowkeep")

StepCallback = Callable[[str], None]


class JobStopped(RuntimeError):
    """Raised when a job is deliberately stopped between steps."""


def stop_after(last_step: str) -> StepCallback:
    """Return an ``on_step`` callback that stops a job after ``last_step``, for testing recovery."""

    def on_step(step: str) -> None:
        if step == last_step:
            raise JobStopped(f"stopped after {step}")

    return on_step


@contextmanager
def reported(
    store: Store, job: str, as_of: datetime, on_step: StepCallback | None = None
) -> Iterator[Callable[..., None]]:
    """Record a run in ``run_history``, whether it succeeds or fails. Exceptions are re-raised.

    Yields ``report(step, **metrics)``, to be called once a step's results are committed.
    The run's scratch tables are released on exit.
    """
    run_record: dict[str, Any] = {
        "job": job,
        "as_of": as_of,
        "status": "failed",
        "steps": [],
    }

    def report(step: str, **metrics: object) -> None:
        run_record["steps"].append({"step": step, **metrics})
        log.info("%s: %s done %s", job, step, metrics)
        if on_step is not None:
            on_step(step)

    try:
        with scratch_scope():
            yield report
        run_record["status"] = "succeeded"
    except Exception as error:
        run_record["error"] = repr(error)
        log.error("%s failed: %s", job, error)
        raise
    finally:
        store.journal("runs").add(run_record)


def run_history(store: Store) -> list[dict[str, Any]]:
    """Return all runs, oldest first, with ``job``, ``as_of``, ``status`` and completed ``steps``."""
    return store.journal("runs").records()


def backup_is_complete(store: Store) -> bool:
    """Return whether all data owned by the queued accounts is marked as archived."""
    return store.journal("backup").latest().get("complete", False)


def mark_backup(store: Store, complete: bool) -> None:
    """Set or clear the backup success marker. Clear it before adding any id to the queue."""
    if backup_is_complete(store) != complete:
        store.journal("backup").add({"complete": complete})

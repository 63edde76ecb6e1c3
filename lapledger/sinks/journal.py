"""Tracks completed steps so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from lapledger.workspace import Folder

_FINISHED_MARKER = "finished"

_log = logging.getLogger(__name__)


def run_steps(
    spark: SparkSession,
    journal_dir: str,
    steps: Mapping[str, Callable[[], object]],
    stop_after: str | None = None,
) -> None:
    """Run the steps in order, skipping those already completed by an interrupted run.

    Once a run finishes, the next call reruns every step. A step is marked complete only after it
    returns, so each must be idempotent. ``stop_after`` exits early, leaving the run unfinished as a failure would.
    """
    if stop_after is not None and stop_after not in steps:
        raise ValueError(
            f"unknown step {stop_after!r}; the steps are {', '.join(steps)}"
        )
    journal = Folder(spark, journal_dir)
    run_number = len(journal.find(f"*/{_FINISHED_MARKER}")) + 1
    for name, step in steps.items():
        if journal.has(f"{run_number}/{name}"):
            _log.info("step %s was done before the restart", name)
        else:
            _log.info("starting step %s", name)
            step()
            journal.touch(f"{run_number}/{name}")
        if name == stop_after:
            return
    journal.touch(f"{run_number}/{_FINISHED_MARKER}")

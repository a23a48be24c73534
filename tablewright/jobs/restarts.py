"""Simulate crashes to verify that jobs recover on restart."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright.errors import TablewrightError
from tablewright.sinks.target import Audit


class SimulatedCrash(BaseException):
    """Simulates a killed process. Not an ``Exception`` subclass, so it bypasses sink cleanup."""


def crash_at_write(write_no: int) -> Audit:
    """Return an audit hook that crashes when write ``write_no`` is staged but not yet published."""
    write_counter = itertools.count(1)

    def audit(_: DataFrame) -> None:
        if next(write_counter) == write_no:
            raise SimulatedCrash

    return audit


def run_with_crash_and_restart(
    job: Callable[[Audit | None], None], at_write: int
) -> None:
    """Run ``job``, crash it just before write number ``at_write`` is published, and restart it.

    Raises ``TablewrightError`` if the job never reaches that write, since recovery was not tested.
    Pass ``at_write=0`` for a job that performs no writes.
    """
    try:
        job(crash_at_write(at_write))
    except SimulatedCrash:
        job(None)
    else:
        if at_write:
            raise TablewrightError(
                f"the job ended without being stopped at write {at_write}"
            )

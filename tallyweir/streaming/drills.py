"""Fault injection for recovery drills: fail a job between output and commit to verify that it recovers on restart."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyweir.streaming.runner import Sink

Result = TypeVar("Result")


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a job failure during a recovery drill."""


class _FaultInjectingSink:
    """Wraps a sink and raises ``InjectedFailure`` immediately after writing ``fail_after`` batches."""

    def __init__(self, sink: Sink, fail_after: int):
        self._sink = sink
        self.outputs_left = fail_after

    def __call__(self, rows: DataFrame) -> None:
        self._sink(rows)
        self.outputs_left -= 1
        if not self.outputs_left:
            raise InjectedFailure("recovery drill: stopping before the commit")


def run_with_injected_failures(run_job: Callable[[Sink], Result], sink: Sink) -> Result:
    """Run a job to completion, failing and restarting it between output and commit of its first two batches.

    The first restart tests recovery with nothing committed; the second tests resuming after a committed batch.
    """
    for fail_after in (1, 2):
        failing_sink = _FaultInjectingSink(sink, fail_after)
        try:
            return run_job(failing_sink)
        except StreamingQueryException:
            if failing_sink.outputs_left:
                raise
    return run_job(sink)

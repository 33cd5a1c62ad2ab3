"""Micro-batch processing with ``foreachBatch``."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweir.workspace import cached, temporary_folder, temporary_tables

Sink = Callable[[DataFrame], None]


def run_per_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    *,
    interval: float,
    drain: bool = False,
    checkpoint: str | None = None,
    cache: bool = False,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch ID, triggering every ``interval`` seconds.

    With ``drain``, the query processes all available data without waiting and then stops. Without a
    ``checkpoint`` directory, progress is not preserved across runs. ``cache`` persists each batch while it
    is processed. No watermark is set, so late records are never dropped. A batch's intermediate tables
    are deleted when ``process_batch`` returns.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(), cached(batch) if cache else nullcontext():
            process_batch(batch, batch_id)

    trigger = (
        {"availableNow": True} if drain else {"processingTime": f"{interval:f} seconds"}
    )
    return (
        stream.writeStream.foreachBatch(handle_batch)
        .option(
            "checkpointLocation",
            checkpoint or temporary_folder(stream.sparkSession, "stream"),
        )
        .trigger(**trigger)
        .start()
    )

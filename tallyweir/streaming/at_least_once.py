"""At-least-once jobs that commit consumer group offsets after writing each micro-batch.

Offsets are stored as plain rows, so they remain valid across code changes. A job that stops between writing
its output and committing emits those records again on restart, but never loses any.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir import schemas
from tallyweir.functions.clock import utc_time
from tallyweir.operators.groups import commits_to_progress, furthest_progress
from tallyweir.operators.offsets import get_offset_ranges
from tallyweir.operators.records import filter_topics
from tallyweir.sources import RecordSource, Topics
from tallyweir.stores import FolderStore, Table
from tallyweir.streaming.runner import Sink, run_per_batch
from tallyweir.streaming.views import checkpoint_folder
from tallyweir.workspace import materialize

GROUP_POSITIONS = Table(
    "group_positions",
    f"group_id string, {schemas.POSITIONS_SCHEMA}, reached_time timestamp_ntz, last_commit_time timestamp_ntz",
    furthest_progress,
)


def record_commits(store: FolderStore, commits: DataFrame) -> None:
    """Upsert commits into the consumer group offsets. Duplicate or lower commits leave the offsets unchanged."""
    store.add(GROUP_POSITIONS, commits_to_progress(commits))


def load_group_offsets(
    store: FolderStore, group: str, topics: Topics = None
) -> DataFrame:
    """Return a consumer group's offsets for ``topics``, or for all topics if ``None``."""
    group_offsets = filter_topics(store.read(GROUP_POSITIONS), topics).filter(
        F.col("group_id") == group
    )
    return group_offsets.select(*schemas.PARTITION_KEYS, "next_offset")


def run_at_least_once(
    source: RecordSource,
    topics: Topics,
    store: FolderStore,
    group: str,
    sink: Sink,
    *,
    interval: float = 2,
    drain: bool = False,
) -> StreamingQuery:
    """Write each micro-batch to ``sink``, resuming from the consumer group's offsets in ``store``."""
    source.require_order()
    start_offsets = materialize(load_group_offsets(store, group, topics), "group-start")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        sink(batch)
        commits = get_offset_ranges(batch).withColumns(
            {
                "group_id": F.lit(group),
                "committed_offset": F.col("until_offset"),
                "commit_time": utc_time("current_timestamp()"),
            }
        )
        record_commits(store, commits)

    stream = source.resume(topics, start_offsets)
    return run_per_batch(
        stream,
        process_batch,
        interval=interval,
        drain=drain,
        cache=source.cache_batches,
    )


def follow_commits(
    commits: DataFrame, store: FolderStore, *, interval: float = 5, drain: bool = False
) -> StreamingQuery:
    """Upsert a stream of commits from other consumers into the consumer group offsets."""
    return run_per_batch(
        commits,
        lambda batch, _batch_id: record_commits(store, batch),
        interval=interval,
        drain=drain,
        checkpoint=checkpoint_folder(store, GROUP_POSITIONS.name),
    )

"""Topic replication to a mirror that assigns its own offsets, and consumer group offset translation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir import schemas
from tallyweir.operators.groups import GROUP_PARTITION_KEYS, filter_successful_commits
from tallyweir.operators.pages import in_offset_order
from tallyweir.operators.ranges import with_records_below
from tallyweir.operators.sizing import join_lookup
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.sources import RecordSource, Topics
from tallyweir.stores import Combine, FolderStore, Table, load_offsets
from tallyweir.streaming.exactly_once import run_exactly_once

MIRRORED_RECORDS = Table(
    "mirrored_records", f"{schemas.RECORDS_SCHEMA}, mirror_offset bigint"
)
MIRROR_END_OFFSETS = Table(
    "mirror_ends",
    "topic string, partition_id bigint, mirror_end bigint",
    Combine(mirror_end="sum"),
)
TRANSLATED_POSITIONS = Table(
    "translated_positions",
    "group_id string, topic string, partition_id bigint, committed_offset bigint, "
    "mirror_offset bigint, source_offset bigint",
)


def start_mirror(
    source: RecordSource,
    topics: Topics,
    mirror: FolderStore,
    *,
    interval: float = 5,
    drain: bool = False,
) -> StreamingQuery:
    """Copy each record unchanged to ``MIRRORED_RECORDS`` exactly once, with mirror offsets from 0 per partition.

    Each batch continues from ``MIRROR_END_OFFSETS``. A concurrent writer that advanced those would also have
    advanced the saved source offsets, causing the batch to fail.
    """

    def assign_mirror_offsets(
        records_df: DataFrame, ranges_df: DataFrame
    ) -> dict[Table, DataFrame]:
        ranked_df = join_lookup(
            in_offset_order(records_df).drop("previous"),
            mirror.read(MIRROR_END_OFFSETS),
            PARTITION_KEYS,
            "left",
        )
        return {
            MIRRORED_RECORDS: ranked_df.withColumn(
                "mirror_offset", F.expr("coalesce(mirror_end, 0) + rank")
            ),
            MIRROR_END_OFFSETS: ranges_df.withColumnRenamed("records", "mirror_end"),
        }

    return run_exactly_once(
        source,
        topics,
        mirror,
        assign_mirror_offsets,
        counted=True,
        interval=interval,
        drain=drain,
    )


def translate_positions(mirror: FolderStore, commits_df: DataFrame) -> DataFrame:
    """Map committed offsets in mirrored topics to mirror offsets, then overwrite and return ``TRANSLATED_POSITIONS``.

    ``source_offset`` is the original offset of the next mirrored record, or null at the end of the partition.
    """
    snapshot = mirror.snapshot()
    mirrored_df = snapshot.read(MIRRORED_RECORDS)
    topics = snapshot.read(MIRROR_END_OFFSETS).agg(F.collect_set("topic")).scalar()
    offsets_df = filter_successful_commits(commits_df).filter(
        F.array_contains(topics, F.col("topic"))
    )
    translated_df = with_records_below(
        offsets_df.select(*GROUP_PARTITION_KEYS, "committed_offset").distinct(),
        "committed_offset",
        mirrored_df,
        next_record="source_offset",
        staged=True,
    )
    return mirror.replace(
        TRANSLATED_POSITIONS,
        translated_df.withColumnRenamed("records_below", "mirror_offset"),
    )


def mirror_and_translate(
    source: RecordSource, topics: Topics, commits_df: DataFrame, mirror_dir: str
) -> DataFrame:
    """Sync the mirror in ``mirror_dir`` with the records now in ``source``, then translate the committed offsets."""
    mirror = FolderStore(source.spark, mirror_dir)
    for source_window in source.in_order(topics, load_offsets(mirror, topics)):
        start_mirror(source_window, topics, mirror, drain=True).awaitTermination()
    return translate_positions(mirror, commits_df)

"""Putting a partition's records in offset order without bringing them to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.schemas import PARTITION_KEYS, RECORD_ID_COLUMNS

PAGE_BITS = 12


def group_records_by_page(records: DataFrame, bits: int) -> DataFrame:
    """Gather records by ``page`` of ``2**bits`` offsets, as ``members``: distinct, and in offset order.

    A page can't hold more records than it has offsets, however busy its partition is.
    """
    member = F.struct(
        "record_offset",
        *(name for name in records.columns if name not in RECORD_ID_COLUMNS),
    )
    return records.groupBy(
        *PARTITION_KEYS, F.shiftright("record_offset", bits).alias("page")
    ).agg(F.sort_array(F.collect_set(member)).alias("members"))


def in_offset_order(records: DataFrame) -> DataFrame:
    """One row per record, with its ``rank`` from 0 in its partition and the ``previous`` record's columns.

    Records cross one shuffle, into pages. Only each page's size and last record are ordered across a whole
    partition, so a partition that holds most of the records still spreads over all tasks.
    """
    # The join below implies this filter for one side only. Stated for both, it lets them share the shuffle.
    pages = group_records_by_page(records, PAGE_BITS).filter(F.col("page").isNotNull())
    members = F.col("members")
    in_order = Window.partitionBy(*PARTITION_KEYS).orderBy("page")
    ends = pages.select(
        *PARTITION_KEYS,
        "page",
        F.size(members).alias("count"),
        F.element_at(members, -1).alias("last"),
    )
    carries = ends.select(
        *PARTITION_KEYS,
        "page",
        (F.sum("count").over(in_order) - F.col("count")).alias("earlier"),
        F.lag("last").over(in_order).alias("before"),
    )
    shifted = F.slice(F.array_prepend(members, F.col("before")), 1, F.size(members))
    pairs = F.arrays_zip(members.alias("member"), shifted.alias("previous"))
    return (
        pages.join(carries, [*PARTITION_KEYS, "page"])
        .select(*PARTITION_KEYS, "earlier", F.posexplode(pairs).alias("place", "pair"))
        .select(
            *PARTITION_KEYS,
            "pair.member.*",
            (F.col("earlier") + F.col("place")).alias("rank"),
            "pair.previous",
        )
    )

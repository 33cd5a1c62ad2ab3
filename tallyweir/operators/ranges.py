"""Range joins between records and offset ranges that avoid a per-partition Cartesian product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.bitmaps import (
    BLOCK_BITS,
    bitmask_from_offset,
    first_offset,
    offset_block,
)
from tallyweir.operators.pages import group_records_by_page
from tallyweir.operators.records import offset_bitmaps
from tallyweir.operators.windows import with_preceding
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.workspace import materialize

# A grid cell at scale s covers 2**s blocks. Each scale is 256 times coarser than the previous one.
SCALE_STEP = 8
SCALES = list(range(0, 64, SCALE_STEP))


def _grid_cell(block: Column) -> Column:
    return F.call_function("shiftright", block, F.col("_scale"))


def _ranges_by_block(ranges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each range to the ``blocks`` that it overlaps.

    Each range is binned on the finest grid where it spans at most 257 cells, and each block is joined on its
    cell at every scale. An invalid range spanning billions of unused offsets therefore costs no more than the
    blocks that it actually covers.
    """
    first_block = offset_block("from_offset")
    last_block = offset_block("until_offset - 1")
    scale = (
        F.floor((F.length(F.bin(last_block - first_block)) - 1) / SCALE_STEP)
        * SCALE_STEP
    ).cast("int")
    range_cells = (
        ranges.filter(F.col("from_offset") < F.col("until_offset"))
        .withColumn("_scale", scale)
        .withColumn(
            "_cell",
            F.explode(F.sequence(_grid_cell(first_block), _grid_cell(last_block))),
        )
    )
    block_cells = blocks.withColumn("_scale", F.explode(F.lit(SCALES))).withColumn(
        "_cell", _grid_cell(F.col("_block"))
    )
    return (
        block_cells.join(range_cells, [*PARTITION_KEYS, "_scale", "_cell"])
        .filter(F.col("_block").between(first_block, last_block))
        .drop("_scale", "_cell")
    )


def join_records_to_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each distinct record to every range containing it, keeping the columns of both. Ranges may overlap.

    The join key includes the 64-offset block, so a hot partition is distributed across the cluster.
    """
    offset = F.col("record_offset")
    blocks = group_records_by_page(records, BLOCK_BITS).withColumnRenamed(
        "page", "_block"
    )
    range_cols = [name for name in ranges.columns if name not in PARTITION_KEYS]
    return (
        blocks.join(
            _ranges_by_block(ranges, blocks.drop("members")),
            [*PARTITION_KEYS, "_block"],
        )
        .select(*PARTITION_KEYS, F.inline("members"), *range_cols)
        .filter((offset >= F.col("from_offset")) & (offset < F.col("until_offset")))
    )


def count_in_ranges(bitmaps: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each ``offset_bitmaps`` row to the ranges overlapping its block and count the ``records`` in each overlap."""
    block = F.col("_block")
    start_mask = F.when(
        block == offset_block("from_offset"), bitmask_from_offset("from_offset")
    ).otherwise(-1)
    end_mask = F.when(
        block == offset_block("until_offset"), bitmask_from_offset("until_offset")
    ).otherwise(0)
    bits_in_range = (
        F.col("bits").bitwiseAND(start_mask).bitwiseAND(F.bitwise_not(end_mask))
    )
    blocks = bitmaps.withColumnRenamed("block", "_block")
    overlaps = _ranges_by_block(
        ranges, blocks.select(*PARTITION_KEYS, block).distinct()
    )
    return (
        blocks.join(overlaps, [*PARTITION_KEYS, "_block"])
        .withColumn("records", F.bit_count(bits_in_range))
        .drop("_block")
    )


def with_records_below(
    targets: DataFrame,
    offset_col: str,
    records: DataFrame,
    next_record: str | None = None,
    *,
    staged: bool = False
) -> DataFrame:
    """Add ``records_below`` to ``targets``: the number of records in the partition with an offset below ``offset_col``.

    ``next_record`` names an optional column for the first record offset at or after the target, or null if none exists.
    Records are aggregated into bitmaps, and each target is sorted directly after the bitmap of its block.
    The bitmaps are used twice. Set ``staged`` to materialize them if Spark would otherwise rescan the records.
    """
    target_block = offset_block(offset_col)
    bitmaps = offset_bitmaps(records)
    combined = targets.unionByName(
        materialize(bitmaps, "offset-bitmaps") if staged else bitmaps,
        allowMissingColumns=True,
    )
    is_target = F.col("bits").isNull()
    cumulative = with_preceding(
        combined.withColumn("_first", first_offset(F.col("block"), F.col("bits"))),
        PARTITION_KEYS,
        F.when(is_target, target_block * 2 + 1).otherwise(F.col("block") * 2),
        fill_back="_first" if next_record else None,
        _through_block=(F.sum, F.bit_count("bits").cast("bigint")),
        # Taking the max of a (block, bits) struct would force a sort-based aggregation.
        _nearest_block=(F.max, F.col("block")),
        _nearest_bits=(lambda bits: F.max_by(bits, "_nearest_block"), F.col("bits")),
    )
    remaining_bits = F.when(
        F.col("_nearest_block") == target_block,
        F.col("_nearest_bits").bitwiseAND(bitmask_from_offset(offset_col)),
    ).otherwise(0)
    output_cols = [
        F.coalesce(
            F.col("_through_block") - F.bit_count(remaining_bits), F.lit(0)
        ).alias("records_below")
    ]
    if next_record:
        output_cols.append(
            F.coalesce(first_offset(target_block, remaining_bits), "_first").alias(
                next_record
            )
        )
    return cumulative.filter(is_target).select(*targets.columns, *output_cols)

"""Split unordered records into similarly sized slices that preserve offset order within each partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.text import byte_length
from tallyweir.operators.pages import PAGE_BITS
from tallyweir.operators.sizing import join_lookup
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.workspace import materialize

# Per-record overhead in bytes, excluding the key and payload.
RECORD_BYTES = 32


def with_slice(
    records: DataFrame, max_slice_bytes: int | None, min_slices: int
) -> DataFrame:
    """Add a ``slice`` index, non-decreasing by offset in each partition, capping slices at roughly ``max_slice_bytes``.

    Each slice gets an equal share of every partition's bytes. Sizes are aggregated per page of offsets, so only one
    row per page is sorted.
    """
    with_page = records.withColumn("page", F.shiftright("record_offset", PAGE_BITS))
    window = Window.partitionBy(*PARTITION_KEYS)
    page_sizes = (
        with_page.groupBy(*PARTITION_KEYS, "page")
        .agg(
            F.sum(
                byte_length("record_key") + byte_length("payload") + RECORD_BYTES
            ).alias("bytes"),
            F.min("record_offset").alias("first"),
            F.max("record_offset").alias("last"),
        )
        .withColumns(
            {
                "through": F.sum("bytes").over(window.orderBy("page")),
                "total": F.sum("bytes").over(window),
            }
        )
    )
    page_sizes = materialize(page_sizes, "page-sizes")
    total_bytes = page_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_slices = max(
        min_slices, -(-total_bytes // max_slice_bytes) if max_slice_bytes else 1
    )
    # Integer arithmetic keeps the ordering exact, and the product of bytes and slice count fits in a decimal.
    preceding_bytes_expr = (
        "through - bytes + bytes * (record_offset - first) div (last - first + 1)"
    )
    # Even when replicated once per salt, the page table is much smaller than the records.
    joined = join_lookup(with_page, page_sizes, [*PARTITION_KEYS, "page"])
    return joined.selectExpr(
        *records.columns,
        f"({preceding_bytes_expr})::decimal(19) * {num_slices} div total AS slice",
    )

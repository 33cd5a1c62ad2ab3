"""Offset bitmaps. Each 64-bit bitmap covers a *block* of 64 consecutive offsets, one bit per offset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BITS = 6
BIT_INDEX_MASK = 2**BLOCK_BITS - 1


def offset_block(offset: str) -> Column:
    """Return the index of the block containing ``offset``."""
    return F.expr(f"shiftright({offset}, {BLOCK_BITS})")


def offset_bit(offset: str) -> Column:
    """Return a bitmask with only the bit for ``offset`` set."""
    return F.expr(f"shiftleft(1L, int(({offset}) & {BIT_INDEX_MASK}))")


def bitmask_from_offset(offset: str) -> Column:
    """Return a bitmask covering ``offset`` and all higher offsets in its block."""
    return F.expr(f"shiftleft(-1L, int(({offset}) & {BIT_INDEX_MASK}))")


def first_offset(block: Column, bitmap: Column) -> Column:
    """Return the lowest offset in ``block`` whose bit is set in ``bitmap``, or null if no bit is set."""
    trailing_zeros = F.instr(F.reverse(F.bin(bitmap)), "1") - 1
    return F.when(bitmap != 0, F.shiftleft(block, BLOCK_BITS) + trailing_zeros)

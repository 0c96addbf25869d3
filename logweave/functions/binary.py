"""Fixed-width big-endian integers in binary record values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_bytes(col: Column, width: int) -> Column:
    """``width`` bytes (4 or 8), big-endian two's complement."""
    return F.unhex(F.substring(F.lpad(F.hex(col.cast("bigint")), 16, "0"),
                               17 - 2 * width, 2 * width))


def bytes_to_int(col: Column, width: int) -> Column:
    """Big-endian two's complement of exactly ``width`` bytes (4 or 8); else null."""
    unsigned = F.conv(F.hex(col), 16, 10).cast("decimal(20,0)")
    span = F.lit(str(2 ** (8 * width))).cast("decimal(20,0)")
    half = F.lit(str(2 ** (8 * width - 1))).cast("decimal(20,0)")
    signed = F.when(unsigned >= half, unsigned - span).otherwise(unsigned)
    target = "int" if width == 4 else "bigint"
    return F.when(F.length(col) == width, signed.cast(target))

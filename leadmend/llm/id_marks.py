"""Marks that tell which rows may have one of many integer ids, without moving the rows.

Joining texts with a list of ids sends every text over the network and to disk.
Here each id sets one bit of a table whose size doesn't depend on the number of
ids.  The table goes to every task, and only rows whose bit is set need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table (2 MB).  With more ids, more rows are marked without need.
BITS = 1 << 24


def _place(column: str) -> tuple[Column, Column]:
    """The piece of the table that holds an id's bit, and the bit's position there."""
    number = F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(BITS)) + 1
    return F.bitmap_bucket_number(number), F.bitmap_bit_position(number)


def with_marks(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``rows`` with ``marked``: true wherever ``column`` is one of ``ids``, and for few other rows; false without an id."""
    piece, bit = _place(column)
    table = ids.where(F.col(column).isNotNull()).groupBy(piece.alias("_piece")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(table), piece == F.col("_piece"), "left").select(
        *[rows[c] for c in rows.columns], (F.col(column).isNotNull() & F.coalesce(marked, F.lit(False))).alias("marked"))

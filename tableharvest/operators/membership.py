"""Pick rows by id without moving the others.

A join on an id shuffles both sides once neither is small enough to broadcast.  Where the
rows carry file contents and few of them are wanted, that moves everything to keep a
little.  Here the wanted ids are folded into a bitmap of fixed size, which is broadcast
and tested in the scan.  It lets every wanted row through and few others, so the exact
join that follows moves little more than its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 8 * 4096  # of the bitmaps that Spark builds
BITMAPS = 4096  # 16 MB in all, whatever the number of ids


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITMAPS * BITMAP_BITS))


def with_likely(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``likely``: true if ``key`` is among ``ids``, and for few others, else false.

    ``ids`` has the column ``key``; nulls match nulls.
    """
    bits = ids.select(_bit(key).alias("bit"))
    maps = bits.groupBy(F.floor(F.col("bit") / BITMAP_BITS).alias("_map")).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("_bits"))
    place = _bit(key) % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(maps), F.floor(_bit(key) / BITMAP_BITS) == F.col("_map"), "left")
    return found.withColumn("likely", is_set).drop("_map", "_bits")


def rows_of(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among ``ids``, each as often as ``ids`` has it, with the other columns of ``ids``."""
    return with_likely(rows, key, ids).where("likely").drop("likely").join(ids, key)


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; only rows whose key is repeated, and few others, are shuffled."""
    repeated = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    marked = with_likely(rows, key, repeated)
    return marked.where(~F.col("likely")).unionByName(marked.where("likely").dropDuplicates([key])).drop("likely")

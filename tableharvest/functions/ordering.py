"""Distributed ordering helpers: global row numbers, dense ranks and top-k.

None of them funnels all rows through one task:

- ``row_index`` sorts with a range shuffle, tags each row with its position
  inside its sorted partition, then adds the row count of all earlier
  partitions (a table with one row per partition).
- ``dense_rank_desc`` ranks the distinct values only, then joins back.
- ``top_k`` keeps the k best rows of each group in two steps, first within
  salted sub-groups, so a group holding a third of all rows is spread over
  many tasks.
- ``with_previous`` pairs each row with the previous row of its group in two
  levels (inside blocks of the order key, then across block edges), so no
  ordered pass holds a whole group; ``consecutive_pair_counts`` counts such
  pairs that pass given tests.
- ``running_total`` sums what comes before each row of its group, also in two
  levels: inside the partitions of a range sort, then across them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableharvest.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Add a dense, unique 1-based ``name`` following ``order``, for any partitioning.

    Rows that tie on ``order`` get distinct consecutive numbers in an
    unspecified order.
    """
    tagged = materialize(
        df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    )
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort: small by construction.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
        .drop("_rid", "_part", "_pos", "_offset")
    )


def dense_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """1-based dense rank by ``value`` descending, computed over the distinct values."""
    distinct_values = df.select(value).distinct()
    ranked = row_index(distinct_values, [F.col(value).desc()], "_r").select(
        value, F.col("_r").cast("int").alias(name)
    )
    return df.join(ranked, value)


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          name: str = "rank", salt_buckets: int = 64, salt_by: list[str] | None = None) -> DataFrame:
    """The ``k`` first rows of each group under ``order`` with ``name`` = 1..k.

    ``order`` must be a total order within each group for a deterministic
    result.  The first pass ranks inside ``(group, salt)`` sub-groups, which
    bounds every task's share of a hot group.
    """
    salt_cols = [F.col(c) for c in (salt_by or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        first.drop("_r", "_salt")
        .withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        .where(F.col(name) <= k)
    )


PairTest = Callable[[Column, Column], Column]


def with_previous(df: DataFrame, group: list[str], order: list[str], block: Column,
                  fields: list[str], name: str = "prev") -> DataFrame:
    """``df`` with ``name`` = struct of ``fields`` of the previous row in its group under ``order``.

    The first row of a group gets null.  ``order`` must be a total order
    within each group, and ``block`` a value that never decreases along it
    (for example the hour of a timestamp, or a sequence number divided by a
    width).  Rows are ordered inside ``(group, block)`` only, so one task
    never sorts more than a block of a hot group.  The first row of each
    block then takes the last row of the group's previous non-empty block,
    found by ordering one summary row per block.
    """
    record = F.struct(*[F.col(f) for f in fields])
    key = F.struct(*[F.col(c) for c in order])
    blocked = df.withColumn("_blk", block).withColumn("_rec", record).withColumn("_key", key)
    inside = Window.partitionBy(*group, "_blk").orderBy(*order)
    marked = blocked.withColumn(name, F.lag("_rec").over(inside))
    # One summary row per block (its last row), a plain aggregate that Spark
    # combines map-side before the shuffle.
    summaries = marked.groupBy(*group, "_blk").agg(F.max_by("_rec", "_key").alias("_last"))
    across = Window.partitionBy(*group).orderBy("_blk")
    keys = [*group, "_blk"]
    edges = summaries.select(*[F.col(k).alias(f"_e{i}") for i, k in enumerate(keys)],
                             F.lag("_last").over(across).alias("_before"))
    # Only the first row of each block needs the previous block; the join
    # side is one row per block, far smaller than the rows.  Keys match
    # null-safely, so a group whose key is null is linked like any other.
    firsts = marked.where(F.col(name).isNull()).drop(name)
    match = [F.col(k).eqNullSafe(F.col(f"_e{i}")) for i, k in enumerate(keys)]
    linked = firsts.join(edges, reduce(lambda a, b: a & b, match), "left").withColumnRenamed("_before", name)
    rest = marked.where(F.col(name).isNotNull())
    return rest.unionByName(linked.select(*rest.columns)).drop("_blk", "_rec", "_key")


def consecutive_pair_counts(df: DataFrame, group: list[str], seq: str, fields: list[str],
                            tests: dict[str, PairTest], block_width: int = 1 << 16,
                            extra: tuple[Column, ...] = ()) -> DataFrame:
    """Per group, how many consecutive pairs (in ``seq`` order) pass each test.

    ``seq`` is an integer that is unique within each group.  Each test gets
    the previous and the current row as structs of ``fields`` and returns a
    boolean; a null result does not count.  Consecutive rows are paired by
    ``with_previous`` in blocks of ``block_width`` consecutive ``seq`` values,
    so no ordered pass holds more than a block of one group.  ``extra``
    aggregates over the group's rows (any column of ``df``) join the counts
    in the same aggregate.
    """
    paired = with_previous(df, group, [seq], F.floor(F.col(seq) / F.lit(block_width)), fields, "_prev")
    current = F.struct(*[F.col(f) for f in fields])
    has_prev = F.col("_prev").isNotNull()
    return paired.groupBy(*group).agg(*[
        F.count_if(has_prev & test(F.col("_prev"), current)).cast("bigint").alias(name)
        for name, test in tests.items()
    ], *extra)


def running_total(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group`` under ``order``.

    The first row of a group gets 0.  ``order`` must be a total order within each group.
    Rows are sorted by range, so a group with a third of all rows lies in many
    partitions; each sums its own part and adds the totals of the parts before it.
    """
    placed = materialize(df.orderBy(group, *order).withColumn("_part", F.spark_partition_id()))
    before = (Window.unboundedPreceding, -1)
    totals = placed.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    offsets = totals.select(
        F.col(group).alias("_group"), F.col("_part").alias("_at"),
        F.sum("_sum").over(Window.partitionBy(group).orderBy("_part").rowsBetween(*before)).alias("_offset"),
    )
    inside = F.sum(value).over(Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(*before))
    joined = placed.withColumn("_inside", inside).join(
        offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at")))
    return joined.withColumn(name, F.coalesce("_inside", F.lit(0)) + F.coalesce("_offset", F.lit(0))).drop(
        "_part", "_group", "_at", "_inside", "_offset", "_sum")

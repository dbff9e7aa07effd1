"""Connected components of links between rows, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Each link a-b with the least neighbour of a."""
    least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return links.join(least, F.col("a") == F.col("of")).select("a", "b", "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a row to the least row around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a row and its smaller neighbours to the least of them."""
    tied = _with_least(links)
    return tied.select("a", F.col("least").alias("b")).unionByName(
        tied.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked row: ``id`` and ``component``, the smallest id it reaches.

    ``links`` has two columns of ids of one type, a link in either direction.
    Links with a null end or from a row to itself say nothing and are dropped.
    The links are rearranged until each row is tied to its component's smallest
    one; no task holds a component, and the driver sees only a checksum.
    """
    x, y = links.columns
    ends = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    now = materialize(ends.where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    before, mark = None, _checksum(now)
    while mark != before:
        now = materialize(_small_star(_large_star(now)))
        before, mark = mark, _checksum(now)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

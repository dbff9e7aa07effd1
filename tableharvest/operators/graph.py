"""Reachability over the link graph of crawled pages.

Breadth-first search as repeated joins: each round joins the frontier with
the edge table and removes pages already reached.  Rounds are bounded by the
graph's depth (menu → table page → ...), and every round's frontier is
checkpointed so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.functions import urls
from tableharvest.session import materialize

START_MARKER = "menu_tables.asp"


def link_edges(parsed: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` edges between crawled pages, fragments removed."""
    nodes = parsed.select(F.col("url").alias("dst"))
    raw = parsed.select(F.col("url").alias("src"), F.explode("p.anchors").alias("a")).select(
        "src", urls.link_target(F.col("a.href"), F.col("src")).alias("dst")
    )
    return raw.join(nodes, "dst").select("src", "dst").distinct()


def reachable_pages(parsed: DataFrame, start_marker: str = START_MARKER) -> DataFrame:
    edges = materialize(link_edges(parsed))
    frontier = materialize(
        parsed.where(F.instr(F.col("url"), start_marker) > 0).select("url", F.lit(0).alias("depth"))
    )
    visited = frontier
    depth = 0
    while True:
        step = (
            frontier.join(edges, frontier["url"] == edges["src"])
            .select(F.col("dst").alias("url")).distinct()
            .join(visited.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        step = materialize(step)
        if step.isEmpty():
            break
        visited = materialize(visited.unionByName(step))
        frontier = step
        depth += 1
    reached = visited.select("url")
    linking = edges.join(reached.withColumnRenamed("url", "src"), "src").join(
        reached.withColumnRenamed("url", "dst"), "dst"
    ).groupBy("dst").agg(F.count_distinct("src").alias("in_links"))
    return visited.join(linking.withColumnRenamed("dst", "url"), "url", "left").select(
        "url", F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("in_links"), F.lit(0)).cast("bigint").alias("in_links"),
    )

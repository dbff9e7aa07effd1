"""Mix sources in given proportions, evenly at every point of the result.

Each source is cut into blocks of equally many documents.  A source with the share w of
the mix is due one block every 1/w slots: its block j is released at slot floor(j/w) and
due by slot ceil((j+1)/w).  In each slot the released block with the earliest deadline
goes next.  At any slot every source then has its share of the blocks so far, give or
take less than one block, however long the mix.

The slots are scheduled in frames, all at once.  For that, each frame must know how many
blocks of each source come before it, without the schedule of all frames before.  A
schedule forgets how it began after a few rounds of the sources, so the frame before is
scheduled from a plausible start, and its end is the beginning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableharvest.session import materialize

BLOCK_DOCS = 100
FRAME = 1000
ROUNDS = 8
PART_DOCS = 50_000
UNITS = 2**30  # of which a source's share of the mix is a whole number


def _floor(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _ceil(a: Column, b: Column) -> Column:
    return F.call_function("div", a + b - 1, b)


def _with(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _released(block: Column, source: Column) -> Column:
    return _floor(block * F.col("total"), F.get("units", source))


def _due(block: Column, source: Column) -> Column:
    return _ceil((block + 1) * F.col("total"), F.get("units", source))


def plausible(slot: Column) -> Column:
    """Blocks of each source before a slot: its share rounded down, and one more for those due first."""
    whole = F.transform("units", lambda u: _floor(u * slot, F.col("total")))

    def fill(done: Column) -> Column:
        open_ = F.filter(F.transform(done, lambda d, i: F.struct(_due(d, i).alias("due"), i.alias("source"), (
            F.get("units", i) * slot % F.col("total") != 0).alias("begun"))), lambda x: x["begun"])
        missing = slot - F.aggregate(done, F.lit(0).cast("long"), lambda a, d: a + d)
        first = F.slice(F.sort_array(open_), F.lit(1), missing.cast("int"))
        return _with(F.transform(first, lambda x: x["source"]), lambda more: F.transform(
            done, lambda d, i: d + F.array_contains(more, i).cast("long")))

    return _with(whole, fill)


def scheduled(done: Column, begin: Column, most: Column | None = None) -> Column:
    """The frame from slot ``begin`` on: ``done``, each source's blocks at its end, and the ``order`` of its blocks.

    ``done`` says how many blocks each source has before, ``most`` how many it may have at the end.
    """
    start = F.struct(done.alias("done"), F.array().cast("array<struct<source:int, block:bigint>>").alias("order"))

    def step(state: Column, slot: Column) -> Column:
        waiting = F.transform(state["done"], lambda d, i: F.struct(
            (F.lit(False) if most is None else d >= F.get(most, i)).alias("over"), (_released(d, i) > slot).alias("early"),
            _due(d, i).alias("due"), i.alias("source"), d.alias("block")))
        return _with(F.array_min(waiting), lambda next_: F.struct(
            F.transform(state["done"], lambda d, i: d + (i == next_["source"]).cast("long")).alias("done"),
            F.concat(state["order"], F.array(F.struct(next_["source"].alias("source"), next_["block"].alias("block")))).alias("order")))

    return F.aggregate(F.sequence(begin, begin + F.col("frame") - 1), start, step)


def schedule(shares: DataFrame, end: int, frame: int) -> DataFrame:
    """The slot of every block up to slot ``end`` at least: ``place``, the source's place in ``units``, ``block`` and ``slot``.

    ``shares`` has one row with ``units`` and their ``total``.
    """
    frames = shares.sparkSession.range(-(-end // frame)).select((F.col("id") * frame).alias("begin"), F.lit(frame).cast("long").alias("frame"))
    known = frames.join(F.broadcast(shares.select("units", "total")))
    before = F.greatest(F.col("begin") - frame, F.lit(0).cast("long"))
    nothing = F.transform("units", lambda _: F.lit(0).cast("long"))
    bounds = known.select("*", F.when(F.col("begin") == 0, nothing).otherwise(scheduled(plausible(before), before)["done"]).alias("first"),
                          F.when(F.col("begin") == 0, scheduled(nothing, F.col("begin"))["done"])
                          .otherwise(scheduled(plausible(F.col("begin")), F.col("begin"))["done"]).alias("last"))
    order = materialize(bounds).select("begin", F.posexplode(scheduled(F.col("first"), F.col("begin"), F.col("last"))["order"]))
    return order.select(F.col("col.source").alias("place"), F.col("col.block").alias("block"), (F.col("begin") + F.col("pos")).alias("slot"))


def shares_of(sizes: DataFrame, weights: DataFrame | None) -> DataFrame:
    """One row: the ``keys`` and ``docs`` of all sources in order, their ``units`` of the mix and the ``total`` of these.

    Without ``weights`` a source weighs the square root of its size.  Null, negative and
    infinite weights count as zero; if all are zero, all sources weigh the same.
    """
    weight = F.sqrt("docs") if weights is None else F.col("weight").cast("double")
    known = sizes if weights is None else sizes.join(
        weights.groupBy(_key().alias("of")).agg(F.sum("weight").alias("weight")), F.col("key") == F.col("of"), "left")
    sane = F.when((weight > 0) & (weight < float("inf")), weight).otherwise(0.0)
    listed = known.select("key", "docs", sane.alias("w")).agg(
        F.sort_array(F.collect_list(F.struct("key", "docs", "w"))).alias("s"), F.sum("w").alias("sum"), F.count("*").alias("n"))
    units = F.transform("s", lambda s: F.greatest(F.lit(1), F.round(
        F.when(F.col("sum") > 0, s["w"] / F.col("sum")).otherwise(1 / F.col("n")) * UNITS)).cast("long"))
    row = listed.select(F.col("s.key").alias("keys"), F.col("s.docs").alias("docs"), units.alias("units"))
    return materialize(row.withColumn("total", F.aggregate("units", F.lit(0).cast("long"), lambda a, u: a + u)))


def _key() -> Column:
    """The source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def mix(docs: DataFrame, weights: DataFrame | None = None, block_docs: int = BLOCK_DOCS, seed: int = 0) -> DataFrame:
    """The documents with their place in the mix: ``block``, ``slot``, ``position`` and ``in_target``.

    Sorted by ``position``, the documents follow the target ``weights`` (``source``,
    ``weight``); without them a source weighs the square root of its size, which
    lifts the small ones.  Within a source they come in an order that ``seed`` shuffles.
    ``in_target`` tells the slots before the first source runs short, where the
    proportions hold.  Every document is kept: what is left then follows in the order of
    release, and so do sources without a weight.

    ``docs`` needs ``doc_id`` and ``source``; other columns pass through, except those
    named like the new ones.  A null source is one of its own.  Rows with equal or null
    ids each have a place.  An empty table gives an empty result.

    The ids are spread over parts of at most about PART_DOCS documents, which are
    numbered one after another, so that no task orders a whole source.
    """
    parts = docs.count() // PART_DOCS + 1
    mark = F.xxhash64("doc_id", F.lit(seed))
    part = F.pmod(mark, F.lit(parts))
    pieces = materialize(docs.groupBy(_key().alias("key"), part.alias("part")).agg(F.count("*").alias("size")))
    shares = shares_of(pieces.groupBy("key").agg(F.sum("size").alias("docs")), weights)
    short = F.array_min(F.transform("docs", lambda d, i: _floor(F.floor(d / block_docs) * F.col("total"), F.get("units", i))))
    end, n = shares.select(F.coalesce(short, F.lit(0)), F.size("units")).first()
    frame = max(FRAME, ROUNDS * n)
    placed = schedule(shares, end, frame)

    # Where the blocks of each part of a source go: a short list for every part.
    before = F.sum("size").over(Window.partitionBy("key").orderBy("part")) - F.col("size")
    starts = pieces.select("key", "part", "size", before.alias("before")).withColumn("first", F.floor(F.col("before") / block_docs))
    named = shares.select("total", F.posexplode(F.arrays_zip("keys", "units")).alias("place", "s")).select(
        F.col("s.keys").alias("key"), "place", "total", F.col("s.units").alias("own"))
    blocks = starts.join(named, "key").select("*", F.explode(F.sequence(
        "first", F.floor((F.col("before") + F.col("size") - 1) / block_docs))).alias("block"))
    rest = -(-end // frame) * frame + _floor(F.col("block") * F.col("total"), F.col("own")) * n + F.col("place")
    slots = blocks.join(placed, ["place", "block"], "left").groupBy("key", "part", "before", "first").agg(
        F.sort_array(F.collect_list(F.struct("block", F.coalesce("slot", rest).alias("slot")))).alias("blocks"))

    within = F.row_number().over(Window.partitionBy("key", "part").orderBy("mark", "row.doc_id")) - 1
    rows = docs.select(_key().alias("key"), part.alias("part"), mark.alias("mark"), F.struct("*").alias("row"))
    number = F.col("before") + F.col("within")
    found = rows.withColumn("within", within).join(slots, ["key", "part"]).select(
        "row", number.alias("number"), F.get("blocks", (F.floor(number / block_docs) - F.col("first")).cast("int")).alias("at"))
    new = {"block": F.col("at.block"), "slot": F.col("at.slot"),
           "position": F.col("at.slot") * block_docs + F.pmod("number", F.lit(block_docs)), "in_target": F.col("at.slot") < end}
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in new),
                        *(value.alias(name) for name, value in new.items()))

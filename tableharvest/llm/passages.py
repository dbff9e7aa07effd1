"""Passages that several documents share, word for word or nearly so.

Each document is a row of word shingles.  Under one hash function, all stretches
of it with the same smallest shingle form one compact window: it reaches from
that shingle to the next smaller ones on both sides.  The windows are the nodes
of the Cartesian tree over the hashes, of which those of at least a passage's
length are kept, about two for each such length.

Two documents with a common passage have windows with the same smallest shingle
around it, under most hash functions.  A window is first paired with the first
document that has its shingle.  Where the windows of NEEDED of the HASHES
functions meet at one place, the stretches are compared word by word.

That document may have the shingle in another context, as in a common line.  So
windows that no passage found by then covers are searched for among all earlier
documents with their shingle: those with enough shingles in common around it are
compared, in order of their ids, until one shares a passage.  Windows with the
same shingles around the same smallest one have the same partner, so only the
first of them is searched for and compared with; the windows of a very common
shingle are dealt out in blocks, each two of which are searched by themselves.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableharvest.llm.storage import stored
from tableharvest.llm.words import mixed, shingles_at, slices, words_of

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
HASHES = 4
NEEDED = 2
PART_WINDOWS = 10_000
LIKELY_FIRST = 64
PART_LIKELY = 4_096
BROADCAST_SPANS = 500_000
_LEAST = PASSAGE_WORDS - SHINGLE_WORDS + 1
_SEEDS = np.random.default_rng(8).integers(0, 2**64, HASHES, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
WINDOWS = "array<struct<key:bigint, start:int, at:int, end:int>>"


def with_texts(docs: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """The texts of the documents in ``spans`` with a list, ``name``, of each one's spans (all columns but ``doc_id``)."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct(*(c for c in spans.columns if c != "doc_id"))).alias(name))
    # The size of the lists follows from the number of spans.
    return docs.join(F.broadcast(lists) if spans.count() <= BROADCAST_SPANS else lists, "doc_id")


def _running(best: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """The least or greatest of each ``n`` neighbours; one value for each place where so many begin."""
    width = 1
    while 2 * width <= n:
        values, width = best(values[:-width], values[width:]), 2 * width
    return best(values[: len(values) - (n - width)], values[n - width :])


def compact_windows(hashes: np.ndarray, least: int, begins: np.ndarray | None = None) -> np.ndarray:
    """``start``, place ``at`` of the smallest hash and ``end`` (exclusive) of each window of at least ``least`` shingles.

    The hashes may be those of several texts in a row, each beginning at one of ``begins``; no window spans two.
    """
    kind = [("start", np.int64), ("at", np.int64), ("end", np.int64)]
    if len(hashes) < least:
        return np.zeros(0, kind)
    begins = np.zeros(1, np.int64) if begins is None else np.unique(begins[begins < len(hashes)])
    # The smallest hash of a window and those that end it are each the smallest of ``least`` neighbours.
    smallest = _running(np.minimum, hashes, least)
    text = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(hashes)))
    smallest[text[: len(smallest)] != text[least - 1 :]] = 0
    edge = np.zeros(least - 1, hashes.dtype)
    at = np.flatnonzero(_running(np.maximum, np.concatenate([edge, smallest, edge]), least) == hashes)
    value, text = hashes[at], text[at]
    left, right = np.arange(-1, len(at) - 1), np.arange(1, len(at) + 1)
    for to, ends in ((left, np.less_equal), (right, np.less)):
        open_ = np.flatnonzero((to >= 0) & (to < len(at)))
        while len(open_):
            there = to[open_]
            open_ = open_[(text[there] == text[open_]) & ~ends(value[there], value[open_])]
            to[open_] = to[to[open_]]
            open_ = open_[(to[open_] >= 0) & (to[open_] < len(at))]
    first, last = begins[text], np.append(begins[1:], len(hashes))[text]
    found = np.zeros(len(at), kind)
    found["at"] = at
    found["start"] = np.maximum(first, np.where(left >= 0, at[left] + 1, 0))
    found["end"] = np.minimum(last, np.where(right < len(at), at[right.clip(max=len(at) - 1)], len(hashes)))
    return found[found["end"] - found["start"] >= least]


def _shingle_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's shingles in their order."""
    for part in slices(texts):
        words = words_of(part)
        runs = shingles_at(words.hashes, SHINGLE_WORDS)
        for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield runs[start : max(start, end - SHINGLE_WORDS + 1)]


def windows(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The compact windows of texts under all hash functions; a key tells function and shingle."""
    for texts in columns:
        # Handed on slice by slice, since the windows of a whole batch take more room than its texts.
        for part in slices(texts):
            rows = list(_shingle_rows(part))
            begins = np.cumsum([0, *map(len, rows)])
            own = np.concatenate([np.zeros(0, np.uint64), *rows])
            found, keys = [], []
            for seed in range(HASHES):
                hashes = mixed(own + _SEEDS[seed])
                found.append(compact_windows(hashes, _LEAST, begins[:-1]))
                keys.append(hashes[found[-1]["at"]].view(np.int64) & -HASHES | seed)
            cut = np.concatenate(found)
            text = np.searchsorted(begins, cut["at"], side="right") - 1
            order = np.argsort(text, kind="stable")
            places = [(cut[x] - begins[text])[order].astype(np.int32) for x in ("start", "at", "end")]
            ends = np.cumsum(np.bincount(text, minlength=len(rows)))
            yield pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c) for c in (np.concatenate(keys)[order], *places)], ["key", "start", "at", "end"]))


def window_pairs(met: DataFrame, reach: int = 1) -> DataFrame:
    """What each window and that of another document, ``first``, have in common when laid shingle on shingle.

    Both count for ``reach`` shingles to each side of the smallest one, even where the other ends before.
    """
    shift = F.col("at") - F.col("first.at")

    def within(own: str, other: str, shift: Column) -> tuple[Column, Column]:
        at = F.col(f"{own}at")
        return (F.greatest(f"{own}start", F.least(F.col(f"{other}start") + shift, at - (reach - 1))),
                F.least(f"{own}end", F.greatest(F.col(f"{other}end") + shift, at + reach)))

    (start, end), (first_start, first_end) = within("", "first.", shift), within("first.", "", -shift)
    return met.where((F.col("doc_id") > F.col("first.doc_id")) & (end - start >= _LEAST)).select(
        "doc_id", F.col("first.doc_id").alias("first_id"), start.alias("start"), end.alias("end"),
        first_start.alias("first_start"), first_end.alias("first_end"),
        F.col("key").bitwiseAND(HASHES - 1).cast("int").alias("seed"))


def meeting_places(pairs: DataFrame, needed: int = NEEDED) -> DataFrame:
    """Where the windows of ``needed`` hash functions meet, for each two documents of ``pairs``.

    Windows that overlap in at least a passage's length make one place.
    """
    order = Window.partitionBy("doc_id", "first_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") + _LEAST <= before, 0).otherwise(1)
    placed = pairs.withColumn("opens", opens).withColumn("place", F.sum("opens").over(order))
    places = placed.groupBy("doc_id", "first_id", "place").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_start").alias("first_start"),
        F.max("first_end").alias("first_end"), F.count_distinct("seed").alias("functions"))
    return places.where(F.col("functions") >= needed).drop("place", "functions")


def longest_stretch(hit: np.ndarray) -> tuple[int, int]:
    """Begin and end (exclusive) of the longest stretch from hit to hit with the share SIMILARITY of hits."""
    rise = np.concatenate(([0], np.cumsum(100 * hit - round(100 * SIMILARITY))))
    lowest = np.minimum.accumulate(np.where(hit, rise[:-1], np.iinfo(np.int64).max))
    begins = np.searchsorted(-lowest, -rise[1:])
    last = int(np.where(hit, np.arange(len(hit)) - begins, -1).argmax())
    return int(begins[last]), last + 1


def common_stretches(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """All passages of ``own`` of which the share SIMILARITY is in ``other``: the longest, and those left and right of each found.

    Each with the stretch of ``other`` between its first and last shingle, and the share.
    """
    hit = np.isin(own, other)
    found, open_ = [], [(0, len(own))]
    while open_:
        begin, end = open_.pop()
        if end - begin < _LEAST or hit[begin:end].sum() < _LEAST * SIMILARITY:
            continue
        start, until = (begin + x for x in longest_stretch(hit[begin:end]))
        if until - start >= _LEAST:
            there = int(np.flatnonzero(other == own[start])[0])
            ends = np.flatnonzero(other == own[until - 1]) + 1
            last = int(ends[np.abs(ends - there - (until - start)).argmin()])
            found.append((start, until, min(there, last - 1), max(last, there + 1), float(hit[start:until].mean())))
            open_ += [(begin, start), (until, end)]
    return sorted(found)


def long_enough(hit: np.ndarray) -> np.ndarray:
    """Which columns of ``hit`` have the share SIMILARITY of hits between two hits at least a passage's length apart."""
    rise = np.zeros((len(hit) + 1, hit.shape[1]), np.float32)
    np.cumsum(hit - np.float32(SIMILARITY), axis=0, out=rise[1:])
    begins = np.minimum.accumulate(np.where(hit, rise[:-1], np.float32(np.inf))[: len(hit) - _LEAST + 1], axis=0)
    return (hit[_LEAST - 1 :] & (rise[_LEAST:] >= begins - 1e-3)).any(axis=0)


def first_partners(table: pa.Table) -> pa.Table:
    """For each ``open`` window, the first ``candidate`` that shares a passage around the same shingle.

    That is one of an earlier document.  Windows that are ``copied`` in later documents may also get one of their own
    document or themselves, since that is where the copies find their passage first.
    What is found here passes the comparison of the whole windows too, as that one sees the same ``shingles``
    and more; so no later document needs to be tried.
    """
    table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
    doc, keys = table["doc_id"].to_numpy(), table["key"].to_numpy().view(np.uint64)
    copied, candidate = table["copied"].to_numpy(), table["candidate"].to_numpy()
    runs = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(x) for x in runs])
    of = np.repeat(np.arange(len(runs)), sizes)
    _, row = np.unique(mixed(np.concatenate(runs) + mixed(keys)[of]), return_inverse=True)
    held, times = np.unique(row * len(runs) + of, return_counts=True)
    ids, holders = np.divmod(held, len(runs))
    starts = np.concatenate(([0], np.cumsum(np.bincount(ids))))
    order = np.lexsort((np.diff(starts)[ids], holders))  # each window's shingles, the rarest first
    ids, times, bounds = ids[order], times[order], np.searchsorted(holders[order], np.arange(len(runs) + 1))
    ends, least = np.cumsum(sizes), int(np.ceil(_LEAST * SIMILARITY))

    def first(i: int) -> int | None:
        own, n = ids[bounds[i] : bounds[i + 1]], times[bounds[i] : bounds[i + 1]]
        before = i if copied[i] else int(np.searchsorted(doc, doc[i]))
        earlier = holders[starts[own]] < before
        # A partner lacks too few of the shingles to have none of the rarest.
        if not earlier[: int(np.searchsorted(np.cumsum(n), sizes[i] - least + 1)) + 1].any():
            return None
        shared = np.zeros(len(runs), np.int64)
        for x, k in zip(own[earlier].tolist(), n[earlier].tolist(), strict=True):
            shared[holders[starts[x] : starts[x + 1]]] += k
        likely = np.flatnonzero(candidate[:before] & (shared[:before] >= least))
        if not len(likely):
            return None
        by_id = np.argsort(own)
        places = by_id[np.searchsorted(own, row[ends[i] - sizes[i] : ends[i]], sorter=by_id)]
        # The first are tried first, as most windows have their partner there.
        for begin, end in itertools.pairwise([0, *range(LIKELY_FIRST, len(likely), PART_LIKELY), len(likely)]):
            some = likely[begin:end]
            place = np.full(len(runs), len(some))
            place[some] = np.arange(len(some))
            has = np.zeros((len(own), len(some) + 1), bool)
            for k in np.flatnonzero(earlier).tolist():
                has[k, place[holders[starts[own[k]] : starts[own[k] + 1]]]] = True
            fits = some[long_enough(has[places, :-1])]
            if len(fits):
                return int(fits[0])
        return None

    pairs = []
    for i in np.flatnonzero(table["open"].to_numpy()).tolist():
        partner = first(i)
        if partner is None and copied[i] and candidate[i]:
            partner = i
        if partner is not None:
            pairs.append((i, partner))
    own, theirs = np.array(pairs, np.int64).reshape(-1, 2).T
    own_rows, names = table.select(["key", "alike"]).take(own), ["doc_id", "start", "at", "end"]
    return pa.table([*own_rows.columns, *table.select(names).take(theirs).columns], ["key", "alike", *names])


def _stretches(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The shingles of the wanted stretches of each text."""
    for texts, wanted in columns:
        yield pa.array([[own[x["start"] : x["end"]].tobytes() for x in spans] for own, spans in
                        zip(_shingle_rows(texts), wanted.to_pylist(), strict=True)], pa.list_(pa.binary()))


def _surroundings(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The shingles around the smallest one of each window, as far as a shortest passage with it reaches."""
    for texts, found in columns:
        yield pa.array([[own[max(x["start"], x["at"] - _LEAST + 1) : min(x["end"], x["at"] + _LEAST)].tobytes() for x in all_] for own, all_ in
                        zip(_shingle_rows(texts), found.to_pylist(), strict=True)], pa.list_(pa.binary()))


def _alike(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """A number for the shingles around the smallest one of each window: the same for the same shingles in the same order."""
    for texts, found in columns:
        rows = list(_shingle_rows(texts))
        own = np.concatenate([np.zeros(0, np.uint64), *rows])
        powers, inverse = (np.cumprod(np.full(len(own) + 1, x, np.uint64)) for x in (_FACTOR, pow(_FACTOR, -1, 2**64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(own) * powers[:-1])])
        counts = found.value_lengths().to_numpy()
        begins = np.repeat(np.cumsum([0, *map(len, rows)])[:-1], counts)
        start, at, end = (found.flatten().field(x).to_numpy().astype(np.int64) for x in ("start", "at", "end"))
        start, end = np.maximum(start, at - _LEAST + 1) + begins, np.minimum(end, at + _LEAST) + begins
        numbers = mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
        yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(numbers.view(np.int64)))


def _compare(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The common stretches of two runs of shingles."""
    names = ("from", "to", "first_from", "first_to", "similarity")
    kind = pa.struct([*((n, pa.int64()) for n in names[:4]), (names[4], pa.float64())])
    for own, first in columns:
        found = (common_stretches(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64))
                 for a, b in zip(own, first, strict=True))
        yield pa.array([[dict(zip(names, x, strict=True)) for x in all_] for all_ in found], pa.list_(kind))


def with_shingles(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The distinct ``spans`` (``doc_id``, ``start``, ``end``) with their ``shingles``."""
    cut = F.arrow_udf(_stretches, "array<binary>")("text", "spans")
    return stored(with_texts(docs, stored(spans.distinct()), "spans").select("doc_id", "spans", cut.alias("shingles")).select(
        "doc_id", F.explode(F.arrays_zip("spans", "shingles")).alias("s")).select(
        "doc_id", "s.spans.start", "s.spans.end", "s.shingles"))


def passages_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The passages that two documents share at their meeting places."""
    stretches = with_shingles(docs, places.select("doc_id", "start", "end").unionByName(
        places.select(F.col("first_id").alias("doc_id"), F.col("first_start").alias("start"), F.col("first_end").alias("end"))))
    theirs = stretches.toDF("first_id", "first_start", "first_end", "first_shingles")
    both = places.join(stretches, ["doc_id", "start", "end"]).join(theirs, ["first_id", "first_start", "first_end"])
    common = F.arrow_udf(_compare, "array<struct<from:bigint, to:bigint, first_from:bigint, first_to:bigint, similarity:double>>")
    compared = both.select("doc_id", "start", "first_id", "first_start", common("shingles", "first_shingles").alias("all"))
    compared = compared.withColumn("common", F.explode("all"))
    more = SHINGLE_WORDS - 1
    return compared.select(
        "doc_id", (F.col("start") + F.col("common.from")).alias("start_word"), (F.col("start") + F.col("common.to") + more).alias("end_word"),
        "first_id", (F.col("first_start") + F.col("common.first_from")).alias("first_start_word"),
        (F.col("first_start") + F.col("common.first_to") + more).alias("first_end_word"), "common.similarity").distinct()


def in_blocks(rows: DataFrame, sizes: DataFrame, parts: int) -> DataFrame:
    """The windows with the ``part`` to search them in: that of their key, or one for each two blocks of a key in ``sizes``.

    ``open`` windows of one block meet the ``candidate`` ones of the other.
    """
    block, all_ = F.pmod("alike", "blocks"), F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.array_union(
        F.when(F.col("open"), F.transform(all_, lambda x: F.struct(block.alias("own"), x.cast("bigint").alias("other")))).otherwise(F.array()),
        F.transform(all_, lambda x: F.struct(x.cast("bigint").alias("own"), block.alias("other"))))
    dealt = rows.join(F.broadcast(sizes), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("bigint")))
    dealt = dealt.withColumn("block", block).withColumn("pair", F.explode(pairs))
    return dealt.withColumn("open", F.col("open") & (F.col("pair.own") == F.col("block"))).withColumn(
        "candidate", F.col("pair.other") == F.col("block")).withColumn("part", F.when(
            F.col("blocks") > 1, F.xxhash64("key", "pair")).otherwise(F.pmod(F.xxhash64("key"), F.lit(parts)))).drop("blocks", "block", "pair")


def later_pairs(docs: DataFrame, met: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs for the windows of ``met`` whose smallest shingle is in no passage ``found``."""
    covered = found.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("covered"))
    inside = F.exists("covered", lambda x: (x["start_word"] <= F.col("at")) & (F.col("at") + SHINGLE_WORDS <= x["end_word"]))
    left = met.join(covered, "doc_id", "left").withColumn(
        "open", (F.col("doc_id") > F.col("first.doc_id")) & ~F.coalesce(inside, F.lit(False)))
    keys = left.where("open").select("key").distinct()
    left = stored(left.join(keys, "key", "left_semi").select("key", "doc_id", "start", "at", "end", "open"))
    number = F.arrow_udf(_alike, "array<bigint>")("text", "windows")
    left = stored(with_texts(docs, left, "windows").select("doc_id", "windows", number.alias("alike")).select(
        "doc_id", F.explode(F.arrays_zip("windows", "alike")).alias("s")).select("doc_id", "s.windows.*", "s.alike"))
    place = F.struct("doc_id", "at", "start", "end")
    kinds = left.groupBy("key", "alike").agg(F.min(place).alias("w"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last"))
    kinds = stored(kinds.select("key", "alike", "w.*", F.col("last").isNotNull().alias("open"),
                                F.coalesce(F.col("last") > F.col("w.doc_id"), F.lit(False)).alias("copied")))
    sizes = kinds.groupBy("key").agg(F.ceil(F.count("*") / PART_WINDOWS).alias("blocks")).where("blocks > 1")
    cut = F.arrow_udf(_surroundings, "array<binary>")("text", "windows")
    rows = with_texts(docs, kinds, "windows").select("doc_id", "windows", cut.alias("shingles")).select(
        "doc_id", F.explode(F.arrays_zip("windows", "shingles")).alias("s")).select("doc_id", "s.windows.*", "s.shingles")
    partners = in_blocks(rows, sizes, kinds.count() // PART_WINDOWS + 1).groupBy("part").applyInArrow(
        first_partners, f"key long, alike long, doc_id {dict(docs.dtypes)['doc_id']}, start int, at int, end int")
    partners = partners.groupBy("key", "alike").agg(F.min(place).alias("first"))
    return window_pairs(left.where("open").join(partners, ["key", "alike"]), _LEAST)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages that a document shares with an earlier one, the first to have them.

    One row per passage: ``doc_id``, its words from ``start_word`` to ``end_word``
    (exclusive), the same for ``first_id``, and the ``similarity``, the share of the
    passage's shingles that the first document has.  Only passages of at least
    PASSAGE_WORDS words count, and only between rows with different ids.  Null and
    shorter texts have none.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    found = docs.select("doc_id", F.explode(F.arrow_udf(windows, WINDOWS)("text")).alias("w")).select("doc_id", "w.*")
    same = Window.partitionBy("key")
    met = found.withColumn("first", F.min(F.struct("doc_id", "start", "at", "end")).over(same)).withColumn("last", F.max("doc_id").over(same))
    met = stored(met.where(F.col("first.doc_id") < F.col("last")).drop("last"))
    passages = stored(passages_at(docs, stored(meeting_places(window_pairs(met)))))
    later = stored(meeting_places(later_pairs(docs, met, passages), needed=1))
    return passages.unionByName(passages_at(docs, later)).distinct()

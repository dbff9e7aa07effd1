"""How well a corpus predicts each of its texts: stupid-backoff scores over runs of up to ORDER words.

The probability of a word after others is the count of the whole run over that of
the run without the word, if the corpus has the whole run at least MIN_COUNT times,
and else BACKOFF times the probability after one word less.  Without any word before
it, it is the word's share of all words.  A text's score is the sum of the logarithms.

The count table is partitioned by the hash of the run.  Texts are taken in batches.
Each batch lists its distinct runs in hash order, cut at the borders of the count
table's partitions, and one task adds up a partition over all batches.  The totals
return in the order of the lists and are joined to the words of the batch by their
place.  A list never holds fewer than one run, so there are at most as many lists as
runs, however many batches there are.

Runs are counted in ROUNDS.  A longer run can only repeat if all the runs within it
do, so those with a part that the corpus has once are neither sent nor counted.  In
most texts these are the greater part of the longer runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.llm.storage import stored
from tableharvest.llm.words import Words, shingles_at, words_of

ROUNDS = ((1, 2), (3, 4, 5))
ORDER = 5
MIN_COUNT = 2
BACKOFF = 0.4
BATCH_BYTES = 8_000_000
TOTALS = "batch long, part long, size int, n long, totals binary"


def packed(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes in front, then all second ones: the mostly empty high bytes compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _texts(table: pa.Table) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.string()), *table["text"].cast(pa.string()).chunks])


def _places(words: Words, size: int) -> np.ndarray:
    """Where the runs of ``size`` words within texts end."""
    whole = np.ones(len(words.hashes), bool)
    for k in range(size - 1):  # of a shorter text, this reaches into the next one's first words, where no run ends either
        at = words.bounds[:-1] + k
        whole[at[at < len(whole)]] = False
    return np.flatnonzero(whole)


def _runs(words: Words, size: int, counts: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``size`` words that may repeat, and where each one ends.

    They are those whose parts of the greatest length counted in an earlier round all repeat.
    """
    at = _places(words, size)
    part = max((sizes[-1] for sizes in ROUNDS if sizes[-1] < size), default=0)
    for back in range(size - part + 1 if part else 0):
        at = at[counts[part][at - back] >= MIN_COUNT]
    return shingles_at(words.hashes, size)[at - size + 1], at


def _grouped(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the runs in the order of their hashes, and how many there are of each."""
    order = np.argsort(runs)
    ordered = runs[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(runs)])
    return order, np.diff(first, append=len(runs))


def _counts(words: Words, totals: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each length counted so far, how often the corpus has the run that ends at each word; 0 if it cannot repeat.

    The lengths come one by one, since those of all together take several times the room of the texts.
    """
    counts: dict[int, np.ndarray] = {}
    sizes, parts = totals["size"].to_numpy(), totals["part"].to_numpy()
    for size in np.unique(sizes).tolist():
        runs, at = _runs(words, size, counts)
        order, times = _grouped(runs)
        at = at[order]
        del runs, order
        rows = np.flatnonzero(sizes == size)
        found = np.zeros(len(words.hashes), np.int64)
        run = place = 0
        for i in rows[np.argsort(parts[rows])].tolist():
            total = unpacked(totals["totals"][i].as_py(), np.int64)
            each = times[run : run + len(total)]
            found[at[place : place + each.sum()]] = np.repeat(total, each)
            run, place = run + len(total), place + each.sum()
        del at, times
        if any(size == counted[-1] for counted in ROUNDS):
            counts = {size: found}
        yield size, found


def batch_runs(texts: pa.Table, totals: pa.Table, sizes: tuple[int, ...], parts: int) -> pa.Table:
    """The distinct runs of a batch that may repeat with their counts, in ``parts`` ranges of the hash.

    ``n`` is the sum of a list's counts.
    """
    words = words_of(_texts(texts))
    known, last = set(), {}
    for size, found in _counts(words, totals):
        known.add(size)
        last = {size: found}
    cuts = np.array([-(-k * 2**64 // parts) for k in range(1, parts)], np.uint64)
    names = ["batch", "part", "size", "n", "runs", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    tables = [pa.schema(zip(names, kinds, strict=True)).empty_table()]
    batch = texts["batch"][0].as_py() if texts.num_rows else None
    for size in sizes if all(s in known for s in range(1, sizes[0])) else ():
        runs, counts = np.unique(_runs(words, size, last)[0], return_counts=True)
        ends = [0, *np.searchsorted(runs, cuts).tolist(), len(runs)]
        rows = [(batch, part, size, int(counts[a:b].sum()), packed(np.diff(runs[a:b], prepend=np.uint64(0))), packed(counts[a:b].astype(np.uint32)))
                 for part, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
        if rows:
            tables.append(pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names))
    return pa.concat_tables(tables)


def part_totals(table: pa.Table) -> pa.Table:
    """For each batch's list of runs, how often the whole corpus has each."""
    totals: list[bytes] = [b""] * table.num_rows
    sizes = table["size"].to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size).tolist()
        runs = [np.cumsum(unpacked(table["runs"][i].as_py(), np.uint64), dtype=np.uint64) for i in rows]
        counts = [unpacked(table["counts"][i].as_py(), np.uint32) for i in rows]
        ends = np.cumsum([len(r) for r in runs])
        order, times = _grouped(np.concatenate(runs))
        del runs
        sums = np.add.reduceat(np.concatenate(counts)[order], np.cumsum(times) - times, dtype=np.int64)
        total = np.empty(len(order), np.int64)
        total[order] = np.repeat(sums, times)
        for i, own in zip(rows, np.split(total, ends[:-1]), strict=True):
            totals[i] = packed(own)
    return table.select(["batch", "part", "size", "n"]).append_column("totals", pa.array(totals, pa.binary()))


def batch_scores(texts: pa.Table, totals: pa.Table, corpus_words: int) -> pa.Table:
    """Score the texts of a batch with the totals of its runs."""
    words = words_of(_texts(texts))
    score, before, counted = np.zeros(len(words.hashes)), None, set()
    for size, counts in _counts(words, totals):
        at = _places(words, size)
        if size == 1:
            score = np.log10(counts / corpus_words)
        else:
            score[at] += np.log10(BACKOFF)
            at = at[counts[at] >= MIN_COUNT]
            score[at] = np.log10(counts[at] / before[at - 1])
        before = counts
        counted.add(size)
    for size in range(2, ORDER + 1):
        if size not in counted:
            score[_places(words, size)] += np.log10(BACKOFF)
    n = np.diff(words.bounds)
    total = np.bincount(np.repeat(np.arange(len(n)), n), score, minlength=len(n))
    return pa.table({"doc_id": texts["doc_id"], "n_words": n, "log_score": total,
                     "word_score": pa.array(total / np.maximum(n, 1), mask=n == 0)})


def backoff_scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (base 10) and its mean per word, ``word_score``, of each text.

    The counts come from all texts, the scored one included.  Words are compared
    without regard to the case of A-Z.  Null texts and texts without a word have
    score 0 and no mean.  Rows with the same id are scored one by one; an empty
    table gives an empty result.
    """
    n_batches = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // BATCH_BYTES + 1
    batches = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_batches)).alias("batch"))
    batches = batches.groupBy("batch")

    def runs_of(sizes: tuple[int, ...]) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda texts, known: batch_runs(texts, known, sizes, n_batches)

    totals = docs.sparkSession.createDataFrame([], TOTALS)
    for sizes in ROUNDS:
        listed = batches.cogroup(totals.groupBy("batch")).applyInArrow(
            runs_of(sizes), "batch long, part long, size int, n long, runs binary, counts binary")
        totals = totals.unionByName(stored(listed.groupBy("part").applyInArrow(part_totals, TOTALS)))

    n_words = totals.where("size = 1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def scores(texts: pa.Table, known: pa.Table) -> pa.Table:
        return batch_scores(texts, known, n_words)

    return batches.cogroup(totals.groupBy("batch")).applyInArrow(
        scores, "doc_id long, n_words long, log_score double, word_score double")

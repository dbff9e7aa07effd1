"""Secrets in texts: fixed patterns, and random strings told by character Markov models.

Three patterns find what is written like a secret: a value assigned to a name
such as ``password``, an access key id and a long hexadecimal run.  Secrets
without such a form look random.  Two first-order character models, one of
random strings and one of ordinary words and identifiers, are trained from
labelled samples; a long run of key characters that the first explains better
by ``MARGIN_BITS`` is reported as ``random``.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SAMPLE_TEXTS = 4000
SAMPLE_STRINGS = 20_000
MARGIN_BITS = 20.0
RUN_CHARS = 20
SPANS = "array<struct<kind:string, start:int, end:int>>"

_NAMES = re.compile(r"passw|secret|token|api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{RUN_CHARS},}}")
_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the fixed patterns find; kinds are numbered as in KINDS."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if _NAMES.search(text.lower()):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found)


def samples(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, strings: int = SAMPLE_STRINGS) -> DataFrame:
    """Labelled strings (``value``, ``random``) from about ``sample_texts`` texts.

    The values that the fixed patterns find are random, and so are digests in
    base 64, which stand for keys that the patterns miss.  The other words are
    ordinary.  At most ``strings`` of each label are returned.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labelled: dict[str, bool] = {}
            for text in batch["text"].to_pylist():
                spans = base_spans(text)
                labelled.update((text[start:end], True) for start, kind, end in spans if kind)
                inside = np.zeros(len(text) + 1, bool)
                for start, _, end in spans:
                    inside[start:end] = True
                labelled.update((m[0], False) for m in _WORD.finditer(text) if not inside[m.start()])
            yield pa.RecordBatch.from_arrays([pa.array(list(labelled), pa.string()),
                                              pa.array(list(labelled.values()), pa.bool_())], ["value", "random"])

    texts = docs.select("text").dropna()
    share = min(1.0, sample_texts / max(texts.count(), 1))
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    found = drawn.mapInArrow(label, "value string, random boolean").distinct()
    made = docs.sparkSession.range(strings // 2, numPartitions=1).select(
        F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit("=")).alias("value"),
        F.lit(True).alias("random"))
    parts = [found.where(F.col("random") == r).orderBy(F.xxhash64("value")).limit(n)
             for r, n in ((True, strings - strings // 2), (False, strings))]
    return parts[0].unionByName(parts[1]).unionByName(made)


def fit(labelled: DataFrame) -> np.ndarray:
    """Bits in favour of a random string for each character after another.

    ``labelled`` has ``value`` and ``random`` and is read by the driver, so it must
    be a bounded sample.  Characters above 127 count as one; a pair is smoothed by one half.
    """
    counts = np.full((2, 128, 128), 0.5)
    for row in labelled.toLocalIterator():
        codes = _codes(row["value"] or "")
        np.add.at(counts[int(bool(row["random"]))], (codes[:-1], codes[1:]), 1)
    ordinary, random = np.log2(counts / counts.sum(axis=2, keepdims=True))
    return random - ordinary


def _codes(value: str) -> np.ndarray:
    """Character codes with a start mark."""
    codes = np.frombuffer(("\0" + value).encode("utf-32-le"), np.uint32)
    return np.minimum(codes, 127).astype(np.int64)


def all_spans(text: str, ratio: np.ndarray, margin: float = MARGIN_BITS) -> list[tuple[int, int, int]]:
    """The fixed patterns' spans and the random-looking runs, or parts of runs, outside them."""
    base = base_spans(text)
    found, taken = list(base), deque(sorted((start, end) for start, _, end in base))
    for m in _RUN.finditer(text):
        at, until = m.start(), m.end()
        while at < until:
            while taken and taken[0][1] <= at:
                taken.popleft()
            start, end = taken[0] if taken and taken[0][0] < until else (until, until)
            if start - at >= RUN_CHARS:
                codes = _codes(text[at:start])
                if ratio[codes[:-1], codes[1:]].sum() >= margin:
                    found.append((at, 3, start))
            at = max(at, end)
    return sorted(found)


def _each(text: Column | str, ratio: np.ndarray, then: Callable, kind: pa.DataType, returns: str) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(ratio)

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([None if x is None else then(x, all_spans(x, shared.value))
                            for x in (t.as_py() for t in texts)], kind)

    return F.arrow_udf(scan, returns)(text)


def secret_spans(text: Column | str, ratio: np.ndarray) -> Column:
    """A column of the spans found in a text: kind, start and end in characters, end exclusive.

    They are in order of start, then of kind as in KINDS.  A null text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    spans = _each(text, ratio, lambda _, found: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found],
                  kind, SPANS)
    return F.coalesce(spans, F.array().cast(SPANS))


def masked(text: str, found: list[tuple[int, int, int]]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``[secret]``."""
    out, at = [], 0
    for start, _, end in found:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def without_secrets(text: Column | str, ratio: np.ndarray) -> Column:
    """A text column with its secrets masked; null stays null."""
    return _each(text, ratio, masked, pa.string(), "string")

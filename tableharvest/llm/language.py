"""Language identification by prediction by partial matching.

Per language, a variable-order context tree over bytes holds how often each
byte followed each context of up to ``order`` bytes.  A text's code length under
a language is the number of bits its tree spends on the text: a byte unseen in a
context costs the context's escape probability and is tried in the next shorter
one (escape method C, without exclusions).  The language with the shortest code wins.

The statistics are frozen after training, so the cost of every context and byte
is worked out once for all languages, and scoring is a table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest.llm.words import Lookup, slices, text_bytes

UNKNOWN = "und"
ORDER = 3
BLOCK = 300_000
SAMPLE_TEXTS = 1000
RESULT = "struct<lang_pred:string, score:double, bits_per_byte:double>"


class Model(NamedTuple):
    """Per order: the contexts with a following byte, the bits they cost in each
    language, the contexts alone and the bits that their escapes cost."""

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _padded(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts with ``order`` line feeds before each, so that every byte has a context."""
    return text_bytes(pc.binary_join_element_wise("\n" * order, texts.cast(pa.string()).fill_null(""), ""))


def _grams(data: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """The byte at each position with the ``order`` bytes before it, as one number."""
    out = np.zeros(len(at), np.uint64)
    for back in range(order, -1, -1):
        out = (out << np.uint64(8)) | data[at - back]
    return out


def _blocks(bounds: np.ndarray, order: int, size: int) -> Iterator[np.ndarray]:
    """Positions that belong to the texts, not to the line feeds before them, block by block."""
    own = np.ones(size, bool)
    for k in range(order):
        own[bounds[:-1] + k] = False
    for start in range(0, size, BLOCK):
        yield np.flatnonzero(own[start : start + BLOCK]) + start


def gram_counts(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each byte followed each context, per language and order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"]
            for lang in pc.unique(langs).to_pylist():
                for texts in slices(batch["text"].filter(pc.equal(langs, lang))):
                    data, bounds = _padded(texts, order)
                    at = np.concatenate(list(_blocks(bounds, order, len(data))))
                    for k in range(order + 1):
                        grams, n = np.unique(_grams(data, at, k), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(grams), pa.string()), pa.array([k] * len(grams), pa.int32()),
                             pa.array(grams.view(np.int64)), pa.array(n, pa.int64())], ["lang", "k", "gram", "n"])

    rows = labelled.select("lang", "text").mapInArrow(count, "lang string, k int, gram long, n long")
    return rows.groupBy("lang", "k", "gram").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, order: int = ORDER) -> Model:
    """Learn from columns ``lang`` and ``text``; rows with a null in either are left out.

    About ``sample_texts`` texts per language are used, chosen by a hash of the
    text and, if there is one, the ``doc_id``.  That bounds the model that the driver
    builds.  Without any labelled text no language is learnt, and every text is ``und``.
    """
    mark = F.xxhash64(*(c for c in ("doc_id", "text") if c in labelled.columns))
    labelled = labelled.select("lang", "text", mark.alias("mark")).dropna(subset=["lang", "text"])
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Model([], [], [], [], [])
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_texts / n))))
    draw = F.pmod("mark", F.lit(1_000_003)) / 1_000_003
    table = gram_counts(labelled.where(draw < share[F.col("lang")]), order).toArrow()
    return build(table, sorted(counts), order)


def build(table: pa.Table, languages: list[str], order: int = ORDER) -> Model:
    """Work out the cost of every context and byte in every language from their counts."""
    lang = np.array(pc.index_in(table["lang"], pa.array(languages)), np.int64)
    k_of, gram, n = (table[c].to_numpy() for c in ("k", "gram", "n"))
    model = Model(languages, [], [], [], [])
    byte = np.uint64(8)
    for k in range(order + 1):
        own = k_of == k
        keys, row = np.unique(gram[own].view(np.uint64), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        seen[row, lang[own]] = n[own]
        contexts, of = np.unique(keys >> byte, return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            hit = np.log2((total + kinds)[of] / seen)
        if k:
            shorter = keys & np.uint64(2 ** (8 * k) - 1)
            below = model.costs[-1][np.searchsorted(model.grams[-1], shorter)]
        else:
            below = np.full((len(keys), len(languages)), 8.0)
        model.grams.append(keys)
        model.costs.append(np.where(seen > 0, hit, escape[of] + below))
        model.contexts.append(contexts)
        model.escapes.append(escape)
    return model


class Scorer:
    """Code lengths of texts under a frozen model."""

    def __init__(self, model: Model):
        self.model, self.order = model, len(model.grams) - 1
        self.grams = [Lookup(x) for x in model.grams]
        self.contexts = [Lookup(x) for x in model.contexts]
        self.costs = model.costs

    def bits(self, texts: pa.Array) -> np.ndarray:
        """The code length of each text in each language."""
        data, bounds = _padded(texts, self.order)
        total = np.zeros((len(texts), len(self.model.languages)))
        for at in _blocks(bounds, self.order, len(data)):
            self._block(total, np.searchsorted(bounds, at, side="right") - 1, _grams(data, at, self.order))
        return total

    def _block(self, total: np.ndarray, text: np.ndarray, keys: np.ndarray) -> None:
        """Add the bits of some bytes, given with their contexts, to the totals of their texts."""
        for k in range(self.order, -1, -1):
            row = self.grams[k].find(keys)
            hit = row >= 0
            self._add(total, text[hit], self.costs[k], row[hit])
            text, keys = text[~hit], keys[~hit]
            before = self.contexts[k].find(keys >> np.uint64(8))
            known = before >= 0
            self._add(total, text[known], self.model.escapes[k], before[known])
            keys = keys & np.uint64(2 ** (8 * k) - 1)
        total += 8.0 * np.bincount(text, minlength=len(total))[:, None]

    @staticmethod
    def _add(total: np.ndarray, text: np.ndarray, costs: np.ndarray, row: np.ndarray) -> None:
        if len(text):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[first]] += np.add.reduceat(costs[row], first, axis=0)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language, its share of the probability and the bits it spends per byte."""
        bits = self.bits(texts)
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        size = np.diff(text_bytes(texts)[1])
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        name = pa.array(self.model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [pc.if_else(pa.array(letters), name, UNKNOWN), pa.array(np.where(letters, score, 0.0)),
             pa.array(least / np.maximum(size, 1))], ["lang_pred", "score", "bits_per_byte"])


def language(text: Column | str, model: Model) -> Column:
    """A column of ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0.  Equally short
    codes go to the language whose name sorts first.  A model without a language calls
    every text ``und``, with the 8 bits per byte of a text that nothing explains.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(8.0).alias("bits_per_byte"))
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in columns:
            parts = [scorer.predict(x) for x in slices(texts)]
            yield pa.concat_arrays(parts) if parts else scorer.predict(texts)

    return F.arrow_udf(predict, RESULT)(text)

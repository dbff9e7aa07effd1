"""Text quality from how well dictionaries of good and bad text compress it.

Two Zstandard dictionaries are trained, one from good and one from bad labelled
texts.  A text is compressed block by block under each.  The difference of the
two sizes, as a share of the larger, tells which it resembles; the compressed
share of the text itself tells repetitive text, which both shorten alike.  A logistic
curve fitted to labelled texts that the dictionaries have not seen turns these
into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest.llm.words import text_bytes

SAMPLE_TEXTS = 4000
DICTIONARY_BYTES = 112 * 1024
BLOCK = 1024
PIECES = 6
LEVEL = 3


class Model(NamedTuple):
    """Dictionaries of bad and good text, the logistic weights and the share of good texts."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray
    good_share: float


class Compressors:
    """Compressed sizes of texts under both dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.all = [self._one(d) for d in dictionaries]

    @staticmethod
    def _one(content: bytes) -> zstandard.ZstdCompressor:
        if len(content) < 8:
            return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text a constant, the size difference, the compressed share, their products and the length."""
        data, bounds = text_bytes(texts)
        view = memoryview(data)
        sizes = np.zeros((len(texts), 2))
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            for at in range(start, end, BLOCK):
                block = view[at : min(at + BLOCK, end)]
                sizes[i, 0] += len(self.all[0].compress(block))
                sizes[i, 1] += len(self.all[1].compress(block))
        length = np.maximum(np.diff(bounds), 1)
        difference = (sizes[:, 0] - sizes[:, 1]) / np.maximum(sizes.max(axis=1), 1)
        share = sizes[:, 1] / length
        return np.column_stack([np.ones(len(texts)), difference, share, share**2, difference * share, np.log(length)])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to PIECES blocks from all over each text."""
    for batch in batches:
        good, blocks = [], []
        for label, text in zip(batch["good"].to_pylist(), batch["text"].to_pylist(), strict=True):
            data = text.encode()
            step = max(BLOCK, len(data) // PIECES)
            for at in range(0, len(data), step):
                good.append(label)
                blocks.append(data[at : at + BLOCK])
        yield pa.RecordBatch.from_arrays([pa.array(good, pa.bool_()), pa.array(blocks, pa.binary())], ["good", "block"])


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the blocks themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _logistic(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        bend = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + 1e-2 * np.eye(len(weights))
        step = np.linalg.solve(bend, features.T @ (good - p) - 1e-2 * weights)
        weights += np.clip(step, -5, 5)
    return weights


def fit(labelled: DataFrame) -> Model:
    """Learn from columns ``text`` and ``good`` (boolean); rows with a null in either are left out.

    ``labelled`` must be a bounded sample, as ``sample_labels`` draws it: the driver
    gets a few blocks and figures of every text.  One half of the texts, by a hash
    of the text, makes the dictionaries and the other fits the curve.
    """
    texts = labelled.select("text", "good").dropna()
    half = F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2))
    table = texts.where(half == 0).mapInArrow(_pieces, "good boolean, block binary").toArrow()
    good, blocks = table["good"].to_pylist(), table["block"].to_pylist()
    dictionaries = tuple(_dictionary([b for b, g in zip(blocks, good, strict=True) if g is label]) for label in (False, True))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in batches:
            features = compressors.features(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(features.tolist(), pa.list_(pa.float64()))],
                                             ["good", "features"])

    seen = texts.where(half == 1).mapInArrow(measure, "good boolean, features array<double>").toArrow()
    if not seen.num_rows:
        return Model(dictionaries, np.zeros(6), 0.5)
    is_good = np.array(seen["good"].to_pylist(), float)
    return Model(dictionaries, _logistic(np.array(seen["features"].to_pylist()), is_good), float(is_good.mean()))


def sample_labels(labels: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``texts`` labelled ``doc_id`` of each ``quality`` (0 or 1), chosen by a hash of the id.

    An id with several labels takes the lowest.  The result is small enough to broadcast.
    """
    labels = labels.select("doc_id", "quality").dropna()
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for quality in (0, 1):
        share = F.when(F.col("quality") == quality, min(1.0, texts / max(counts.get(quality, 0), 1))).otherwise(share)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_003)) < share * 1_000_003)
    return drawn.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))


def quality(text: Column | str, model: Model) -> Column:
    """A column of the probability that a text is good.

    Null and empty texts get the share of good texts among the labelled ones.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = Compressors(shared.value.dictionaries)
        for texts in columns:
            odds = np.clip(compressors.features(texts) @ shared.value.weights, -30, 30)
            empty = np.diff(text_bytes(texts)[1]) == 0
            yield pa.array(np.where(empty, shared.value.good_share, 1 / (1 + np.exp(-odds))))

    return F.arrow_udf(score, "double")(text)

"""Token counts without encoding whole texts.

Byte-level BPE first splits a text into pre-tokens and merges within each.  The
vocabulary strings that encode alone as one token are found once, by encoding
the vocabulary itself.  A pre-token among them counts as one without any merge;
only the others are merged, each distinct one once for many texts.

The shortcut knows one pre-tokenizer, the usual byte-level split, over Latin
text.  A text with other letters or with the string of a special token, or any
text under another kind of tokenizer, is encoded whole by the library.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tableharvest.llm.words import Lookup, slices, text_bytes

KNOWN_MOST = 500_000
SEGMENT = 1_000_000
#: Letters, digits and white space below U+0250; every character of _PLAIN outside them is a symbol.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_DIGIT = "0-9²³¹¼-¾"
_BLANK = r"\t-\r \x85\xa0"
_PLAIN = re.compile("[\0-ɏ‐-‧€]*")
#: The byte-level split for such texts.
_SPLIT = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_BLANK}{_LETTER}{_DIGIT}]+"
                    rf"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
_CUT = re.compile(r"(?<=[a-z]) (?=[a-z])")


def _segments(text: str) -> Iterator[str]:
    """Parts of a long text, cut where a blank between two letters begins a pre-token."""
    start = 0
    while len(text) - start > SEGMENT and (cut := _CUT.search(text, start + SEGMENT)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Merges:
    """The merge rules of a byte-level vocabulary, applied to many pre-tokens at once."""

    def __init__(self, model: dict, alphabet: dict[int, str]):
        vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.first = np.zeros(256, np.int64)
        for byte, char in alphabet.items():
            self.first[byte] = vocab[char]
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank = Lookup(np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.uint64))

    def sizes(self, pretokens: list[str]) -> np.ndarray:
        """How many tokens remain of each pre-token when no rule applies any more.

        In each round every pre-token has its earliest rule applied at the leftmost place.
        """
        data, bounds = text_bytes(pa.array(pretokens, pa.string()))
        sizes = np.diff(bounds)
        token, word = self.first[data], np.repeat(np.arange(len(sizes)), sizes)
        while len(token) > 1:
            rank = self.rank.find((token[:-1] << 32 | token[1:]).astype(np.uint64)).astype(np.int64)
            rank[(rank < 0) | (word[:-1] != word[1:])] = len(self.made)
            key = np.append(rank, len(self.made)) * len(token) + np.arange(len(token))
            least = np.minimum.reduceat(key, np.flatnonzero(np.diff(word, prepend=-1)))
            rule, at = np.divmod(least, len(token))
            at = at[rule < len(self.made)]
            token[at] = self.made[rule[rule < len(self.made)]]
            sizes[word[at]] -= 1
            active = np.zeros(len(sizes), bool)
            active[word[at]] = True
            stay = active[word]
            stay[at + 1] = False
            token, word = token[stay], word[stay]
        return sizes


class TokenCounter:
    """Counts the tokens of texts under a ``tokenizers`` file, given as its JSON text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        told = json.loads(definition)
        split, model = told.get("pre_tokenizer") or {}, told["model"]
        self.special = [t["content"] for t in told.get("added_tokens") or []]
        self.shortcut = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not told.get("normalizer") and not told.get("post_processor") and model.get("type") == "BPE"
            and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        if self.shortcut:
            self.merges = Merges(model, self._alphabet())
            self.whole = self._whole_tokens()
            self.known = dict(self.whole)

    def _alphabet(self) -> dict[int, str]:
        """The character that stands for each byte of plain text."""
        plain = [chr(i) for i in range(0x2100) if _PLAIN.fullmatch(chr(i))]
        return {byte: char for c in plain
                for byte, char in zip(c.encode(), self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0], strict=True)}

    def _whole_tokens(self) -> dict[str, int]:
        """Vocabulary strings that are one pre-token and encode alone as one token."""
        size = self.tokenizer.get_vocab_size(with_added_tokens=False)
        texts = [t for t in self.tokenizer.decode_batch([[i] for i in range(size)]) if _PLAIN.fullmatch(t)]
        return {t: 1 for t, n in zip(texts, self._encoded(texts), strict=True) if n == 1 and _SPLIT.fullmatch(t)}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        out = [0] * len(texts)
        found: list[tuple[int, Counter]] = []
        for i, text in enumerate(texts):
            if not self.shortcut or not _PLAIN.fullmatch(text) or any(s in text for s in self.special):
                out[i] = self._encoded([text])[0]
            else:
                found += [(i, Counter(_SPLIT.findall(part))) for part in _segments(text)]
        if not found:
            return out
        if len(self.known) > KNOWN_MOST:
            self.known = dict(self.whole)
        new = list(set().union(*(pretokens for _, pretokens in found)) - self.known.keys())
        self.known.update(zip(new, self.merges.sizes(new).tolist(), strict=True))
        for i, pretokens in found:
            out[i] += sum(map(mul, map(self.known.__getitem__, pretokens), pretokens.values()))
        return out


def token_counts(text: Column | str, tokenizer_path: str) -> Column:
    """A column of ``n_bytes`` (UTF-8) and ``n_tokens`` for a text column; null counts as empty.

    No begin, end or other added token is counted.  The string of a special token
    within a text is that token, as the library takes it by default.  The file is
    read on the driver and sent to the executors, which need not have it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = SparkSession.active().sparkContext.broadcast(file.read())

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(shared.value)
        for texts in columns:
            tokens = [n for part in slices(texts) for n in counter.counts(part.fill_null("").to_pylist())]
            sizes = np.diff(text_bytes(texts)[1])
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["n_bytes", "n_tokens"])

    return F.arrow_udf(count, "struct<n_bytes:bigint, n_tokens:bigint>")(text)

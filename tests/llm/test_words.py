"""Words, shingles and the key table against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tableharvest.llm import words
from tests.llm.conftest import prose

TEXTS = st.lists(st.none() | st.text(alphabet="aAbÉ \t\n\x0b\xa0.", max_size=40), max_size=8)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_words_are_equal_where_their_hashes_are(texts):
    found = words.words_of(pa.array(texts, pa.string()))
    expected = [w for t in texts for w in plain_words(t)]
    assert np.diff(found.bounds).tolist() == [len(plain_words(t)) for t in texts]
    assert len(set(zip(expected, found.hashes.tolist(), strict=True))) == len(set(expected)) == len(set(found.hashes.tolist()))


def test_a_long_text_in_segments_gives_the_same_words(monkeypatch):
    texts = pa.array([prose(3000, 3), None, prose(10, 4)])
    whole = words.words_of(texts)
    monkeypatch.setattr(words, "SLICE_BYTES", 500)
    parts = words.words_of(texts)
    assert (whole.hashes == parts.hashes).all() and (whole.bounds == parts.bounds).all()


@settings(max_examples=60, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_sets_have_the_right_sizes(texts, size):
    for text, found in zip(texts, words.shingle_sets(pa.array(texts, pa.string()), size), strict=True):
        own = plain_words(text)
        expected = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())
        assert len(found) == len(expected)


def test_lookup_finds_every_key_and_no_other():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    lookup = words.Lookup(keys[::2])
    assert (lookup.find(keys[::2]) == np.arange(len(keys[::2]))).all()
    assert (lookup.find(keys[1::2]) == -1).all()

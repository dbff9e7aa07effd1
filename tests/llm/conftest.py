"""Small tables of texts, with odd rows that the tests make up."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ke li mo nu ra se ti vo za pel dor min tas kul".split()


def prose(words: int, seed: int) -> str:
    """Made-up prose of invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, letterless and very long texts, and repeats."""
    return [None, "", " \n\t", "a", "One two", "12345 !!", "日本語のテキスト", prose(40_000, 1), prose(80, 2), prose(80, 2)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None if i % 4 == 0 else "xx", None if i % 3 == 0 else f"s{i % 2}", 7) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

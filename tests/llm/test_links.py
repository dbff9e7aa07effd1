"""Near copies of texts and vectors, shared passages and benchmark items, against brute force."""

import random

import numpy as np
import pytest

from tableharvest.llm import components, contamination, jaccard, passages, vectors
from tests.llm.conftest import prose
from tests.llm.test_words import plain_words


def reached(ids, links):
    """The smallest id that links reach from each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def edited(text, seed, share):
    """A copy of the text with some words replaced."""
    draw = random.Random(seed)
    return " ".join(prose(1, seed * 1000 + i) if draw.random() < share else w for i, w in enumerate(text.split()))


def test_components_of_chains_stars_and_odd_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200 + draw.randrange(80), 200 + draw.randrange(80)) for _ in range(60)]
    table = spark.createDataFrame([*links, (7, 7), (None, 3), (300, 300)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.components(table).collect()}
    linked = [(a, b) for a, b in links if a != b]
    expected = reached({x for p in linked for x in p}, linked)
    assert found == expected


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_texts_match_all_pairs(spark, size, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 2000)  # several shards in a block
    line = prose(12, 99)
    texts = [f"{line} {prose(random.Random(i).randint(1, 90), i)}" for i in range(40)]
    texts += [edited(texts[i % 6], i, 0.002 * i) for i in range(60)] + texts[:5] + [line, line.upper(), "", "one"]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = {}
    for i, t in enumerate(texts):
        w = plain_words(t)
        sets[i * 3] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = reached(sets, links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_texts(docs, size, percent).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_similar_texts_are_the_same_in_several_passes(spark, monkeypatch):
    texts = [edited(prose(60, i % 8), i, 0.004 * i) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    at_once = sorted(jaccard.similar_texts(docs).collect())
    passes, compare = [], jaccard._ties
    monkeypatch.setattr(jaccard, "PASS_SHINGLES", 800)
    monkeypatch.setattr(jaccard, "_ties", lambda own, n: passes.append(n) or compare(own, n))
    assert sorted(jaccard.similar_texts(docs).collect()) == at_once
    assert passes[0] > 1
    assert len({r["component_id"] for r in at_once}) < len(texts)


def test_similar_texts_of_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_texts(odd_docs).collect()}
    assert found == {i: 8 if i == 9 else i for i in range(10)}
    assert jaccard.similar_texts(no_docs).count() == 0


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 40)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(120, 8))
    rows = np.concatenate([base, base[:40] + draw.normal(size=(40, 8)) * 0.25, base[:10], 3 * base[:5]]).tolist()
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9 - 1e-12
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True) if a != b]
    least = reached(range(len(rows) + len(odd)), links)
    count = [*(near.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
    found = {r[0]: tuple(r)[1:] for r in vectors.near_vectors(table).collect()}
    assert found == {i: (count[i], least[i], least[i] == i) for i in least}
    assert vectors.near_vectors(table.where("false")).count() == 0


def test_compact_windows_hold_every_stretch_once():
    hashes = np.random.default_rng(2).permutation(60)
    found = passages.compact_windows(hashes, 7)
    for start in range(60):
        for end in range(start + 7, 61):
            at = start + int(hashes[start:end].argmin())
            assert [w for w in found if w[0] <= start and w[2] >= end and w[1] == at] == [w for w in found if w[1] == at] != []


def test_shared_passages_are_found_and_others_left_alone(spark, odd_docs, no_docs):
    shared, line = prose(70, 1000), prose(12, 1001)
    texts = [f"{line} {prose(90, i)} {shared if i % 4 == 0 else ''} {prose(40, 50 + i)}" for i in range(24)]
    texts += [f"{prose(30, 80)} {edited(shared, 4, 0.02)} {prose(30, 81)}", f"{prose(60, 82)} {' '.join(shared.split()[:30])}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {4, 8, 12, 16, 20, 24} and {r["first_id"] for r in found} == {0}
    whole = next(r for r in found if r["doc_id"] == 8)
    assert texts[8].lower().split()[whole["start_word"] : whole["end_word"]] == shared.split()
    assert {(r["doc_id"], r["first_id"]) for r in passages.shared_passages(odd_docs).collect()} == {(9, 8)}
    assert passages.shared_passages(no_docs).count() == 0


def test_passage_of_lines_that_earlier_documents_have_elsewhere(spark):
    words = prose(64, 1100).split()
    lines = [" ".join(words[i : i + 12]) for i in range(0, 56, 8)]
    texts = [f"{prose(70, 1200 + i)} {lines[i % len(lines)]} {prose(70, 1400 + i)}" for i in range(140)]
    texts += [f"{prose(60, 1600 + i)} {' '.join(words)} {prose(60, 1700 + i)}" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["first_id"], r["start_word"], r["end_word"]) for r in passages.shared_passages(docs).collect()}
    assert found == {(141, 140, 60, 124), (142, 140, 60, 124)}


def test_windows_of_a_very_common_line_are_searched_in_blocks(spark, monkeypatch):
    search = passages.first_partners

    def bounded(table):
        assert table.num_rows <= 150
        return search(table)

    monkeypatch.setattr(passages, "PART_WINDOWS", 30)
    monkeypatch.setattr(passages, "first_partners", bounded)
    line, rest = prose(36, 4000), prose(30, 4001)
    texts = [f"{prose(50, 4100 + i)} {line} {prose(50, 4600 + i)}" for i in range(400)]
    texts += [f"{prose(60, 5100 + i)} {line} {rest} {prose(60, 5200 + i)}" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["first_id"]) for r in passages.shared_passages(docs).collect()}
    assert found == {(401, 400), (402, 400)}


def test_passage_that_the_first_document_has_with_words_put_in(spark):
    docs = []
    for i in range(40):
        words = prose(50, 3000 + i).split()
        docs += [(3 * i, " ".join([prose(60, 3100 + i), *words[:25], prose(3, 3200 + i), *words[25:], prose(60, 3300 + i)])),
                 (3 * i + 1, f"{prose(60, 3400 + i)} {' '.join(words)} {prose(60, 3500 + i)}"), (3 * i + 2, " ".join(words))]
    found = passages.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} >= {3 * i + 2 for i in range(40)}
    assert all(r["similarity"] >= passages.SIMILARITY and r["end_word"] - r["start_word"] >= 50 for r in found)


def test_every_passage_of_a_pair_is_found(spark):
    one, two = prose(60, 1800), prose(60, 1801)
    texts = [f"{prose(30, 1810 + i)} {one} {prose(40, 1820 + i)} {two} {prose(30, 1830 + i)}" for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["start_word"], r["end_word"]) for r in passages.shared_passages(docs).collect())
    assert found == [(30, 90), (130, 190)]


def test_benchmark_items_whole_reordered_and_absent(spark, odd_docs, no_docs):
    items = [prose(40, 2000 + i) for i in range(5)] + ["too short", None]
    w = items[1].split()
    texts = [f"{prose(50, 1)} {items[0]} {prose(9, 2)}", " ".join(w[25:] + prose(5, 3).split() + w[:25]),
             " ".join(items[2].split()[:12]) + " " + prose(60, 4), prose(200, 5), items[3].upper() + " " + items[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in contamination.contaminated(docs, table).collect()}
    assert found == {(0, 0): 1.0, (1, 1): 1.0, (4, 3): 1.0, (4, 4): 1.0}
    assert contamination.contaminated(odd_docs, table).count() == contamination.contaminated(no_docs, table).count() == 0
    assert contamination.contaminated(docs, table.where("false")).count() == 0


def test_tiling_marks_the_longest_runs_first_and_no_word_twice():
    item, text = np.arange(1, 21, dtype=np.uint64), np.array([*range(6, 16), 99, *range(1, 11), 98, *range(11, 21)], np.uint64)
    assert contamination.covered(item, text) == 20
    assert contamination.covered(np.array([1, 2, 3, 4, 5] * 2, np.uint64), np.array([1, 2, 3, 4, 5], np.uint64)) == 5


def test_vectors_around_pivots_that_agree(spark, monkeypatch):
    """Pivots that point the same way, but for rounding, hide no link between their cells."""
    draw = np.random.default_rng(2)
    one = draw.normal(size=16)
    near = one + draw.normal(size=(3000, 16)) * 1e-9
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 300)
    table = spark.createDataFrame(list(enumerate(near.tolist())), "vec_id long, embedding array<double>")
    assert {(r["n_links"], r["component_id"]) for r in vectors.near_vectors(table).collect()} == {(2999, 0)}

    # Multiples of a few vectors: each links with all multiples of its own.
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 8)
    some = np.linalg.qr(draw.normal(size=(16, 16)))[0][:8]
    rows = [(i, (some[i % 8] * (1 + i // 8) / 7).tolist()) for i in range(160)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(spark.createDataFrame(rows, table.schema)).collect()}
    assert found == {i: (19, i % 8) for i in range(160)}


def test_texts_of_one_shingle_share_no_block():
    """A tiny set has only equal ones as partners, so nothing ties it to others."""
    parts = jaccard.Parts(90)
    hashes = np.random.default_rng(3).integers(0, 2**64, 200, dtype=np.uint64)
    assert not any(len(parts.keys(np.sort(hashes[i : i + n]))) for n in range(9) for i in range(50))
    assert len(parts.keys(np.sort(hashes[:9])))

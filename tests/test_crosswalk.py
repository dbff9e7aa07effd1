"""Tables matched between editions, against all pairs compared one by one."""

import pytest
import regex

from tableharvest.operators.crosswalk import CROSSWALK_COLUMNS, edition_crosswalk
from tableharvest.plans import reports


def plain_crosswalk(catalog, least=0.8):
    tables = {}
    for r in sorted(catalog, key=lambda r: (r["menu_url"], r["link_pos"])):
        tables.setdefault((r["year"], r["url"]), (r["table_number"], r["table_title"]))
    words = {k: {w.lower() for w in regex.findall(r"\p{L}+", (t or "").split(":")[0])} for k, (_, t) in tables.items()}
    years = sorted({y for y, _ in tables}, key=lambda y: int(y[1:]))
    out = set()
    for before, year in zip(years, years[1:]):
        old, new = ([k for k in tables if k[0] == y] for y in (before, year))
        alike = {(a, b): len(words[a] & words[b]) / len(words[a] | words[b]) for a in new for b in old if words[a] & words[b]}
        alike = {k: s for k, s in alike.items() if s >= least}
        choice = {}
        for pair, s in alike.items():
            for own, other in (pair, pair[::-1]):
                rank = (-s, tables[own][0] != tables[other][0], other[1])
                choice[own] = min(choice.get(own, (rank, other)), (rank, other))
        matched = {a: choice[a][1] for a in new if a in choice and choice[choice[a][1]][1] == a}
        for a in new:
            b = matched.get(a)
            kind = "new" if not b else "kept" if tables[a][0] == tables[b][0] else "renumbered"
            n, title = tables[b] if b else (None, None)
            out.add((year, before, a[1], b and b[1], tables[a][0], n, tables[a][1], title, kind, alike.get((a, b))))
        for b in set(old) - set(matched.values()):
            out.add((year, before, None, b[1], None, tables[b][0], None, tables[b][1], "dropped", None))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_crosswalk_over_the_tables(spark, data_root, name):
    folder = f"{data_root}/{name}"
    expected = plain_crosswalk(reports.table_catalog(spark, folder).collect())
    found = reports.edition_crosswalk(spark, folder)
    rows = found.collect()
    assert found.columns == CROSSWALK_COLUMNS and expected
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_ties_and_odd_titles(spark):
    """Made-up tables: same titles, null titles and numbers, no letters, a year without a neighbour in the calendar."""
    titles = ["Pupils by age: 2011", "pupils by AGE", "Pupils by age", None, "2014: x", "", "a b c d e", "a b c d", "e d c b a f", "É t é"]
    rows = [(year, None if (i + shift) % 3 == 0 else str((i + shift) % 4), t, f"{year}/{(i * 7 + shift) % 11}", "m", i)
            for year, shift in (("d13", 0), ("d14", 1), ("d17", 5)) for i, t in enumerate(titles)]
    rows += [(y, "9", "Another title", u, "n", i) for y, _, _, u, _, i in rows[:15]]
    catalog = spark.createDataFrame(rows, "year string, table_number string, table_title string, url string, menu_url string, link_pos int")
    for least in (0.5, 0.8, 1.0):
        found = edition_crosswalk(catalog, least).collect()
        expected = plain_crosswalk([r.asDict() for r in catalog.collect()], least)
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert edition_crosswalk(catalog.where("false")).count() == 0
    with pytest.raises(ValueError):
        edition_crosswalk(catalog, 0)

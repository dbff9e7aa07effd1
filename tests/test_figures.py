"""Figures against a plain grid of made-up tables, and their revisions against a comparison cell by cell."""

import datetime as dt
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions.grid import table_cells
from tableharvest.operators import figures
from tableharvest.plans import reports


def random_table(draw, tables, depth=0):
    """HTML of a made-up table; adds the cells of it and of tables inside it to ``tables``."""
    cells = tables.setdefault(len(tables) + 1, [])
    number = len(tables)
    taken, html = set(), [draw.choice(["<table>", "<TABLE border=1>"])]
    for row in range(1, draw.randrange(1, 6)):
        html.append(draw.choice(["<tr>", "<TR valign=top>"]))
        column = 1
        for _ in range(draw.randrange(5)):
            wide, high = draw.choice([1, 1, 1, 2, 3]), draw.choice([1, 1, 1, 2, 4])
            while (row, column) in taken:
                column += 1
            text = draw.choice(["", "1,234", "\xa0 5 ", "a &lt; b", "<b>bo</b>ld", "<!-- <td>no</td> -->x", "<script>'<td>'</script>y"])
            shown = re.sub(r"<!--.*?-->|<script>.*?</script>|<b>|</b>", "", text).replace("&lt;", "<")
            cells.append((number, row, column, shown.strip()))
            spans = f' colspan="{wide}"' * (wide > 1) + f" ROWSPAN={high}" * (high > 1) + draw.choice(["", " rowspan=9"]) * (high > 1)
            tag = draw.choice(["td", "TH"])
            nested = random_table(draw, tables, depth + 1) if depth < 2 and draw.random() < 0.1 else ""
            html.append(f"<{tag}{spans}>{text}{nested}{draw.choice(['', f'</{tag}>'])}")
            taken |= {(row + down, column + right) for down in range(high) for right in range(wide)}
            column += wide
        html.append(draw.choice(["</tr>", ""]))
    return "".join(html) + "</table>"


def test_cells_equal_a_plain_grid():
    draw = random.Random(5)
    for _ in range(400):
        tables = {}
        html = "<td>outside</td>".join(random_table(draw, tables) for _ in range(2))
        assert sorted(table_cells(html)) == sorted(c for cells in tables.values() for c in cells), html


@pytest.mark.parametrize("html, cells", [
    ("", []),
    ("<table><td>a<td>b</table>", [(1, 1, 1, "a"), (1, 1, 2, "b")]),  # no row tag
    ("<table><tr><td>a</tr>lost<td>b", [(1, 1, 1, "a"), (1, 2, 1, "b")]),
    ("<table><tr></tr><tr><td colspan=0>a<td colspan=-2>b<td colspan=x>c<td>d", [(1, 2, i + 1, c) for i, c in enumerate("abcd")]),
    ("<table><tr><td colspan=99999999999999999999>a<td>b", [(1, 1, 1, "a"), (1, 1, 1001, "b")]),
])
def test_odd_markup(html, cells):
    assert table_cells(html) == cells


def test_numbers(spark):
    texts = {"12": 12.0, "-1,234.50": -1234.5, "1,234,567": 1234567.0, "0.5": 0.5, "12,34": None, "1,2345": None, "": None, "5.": None,
             ".5": None, "+3": None, "---": None, "1 000": None, "1234,567": None, "٣": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", figures.number(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def plain_number(text):
    return float(text.replace(",", "")) if re.fullmatch(r"-?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?", text) else None


def test_extract_figures(spark, folder):
    pages = {r["url"]: r["html"] for r in reports.decode_pages(spark, folder).collect() if "menu_tables.asp" not in r["url"]}
    expected = set()
    for url, html in pages.items():
        for table, part in enumerate(re.split("(?i)<table", html)[1:], 1):
            for row, line in enumerate(re.split("(?i)<tr", part)[1:], 1):
                for column, cell in enumerate(re.findall(r"(?is)<t[dh][^>]*>(.*?)(?=</?t[dhr]|$)", line), 1):
                    text = re.sub("<[^>]*>", "", cell).strip()
                    expected.add((url, url.split("/")[4], (re.findall(r"\d{3}\.\d{2}", url) or [None])[0], table, row, column, plain_number(text)))
    for _ in range(2):  # the second time replaces the first
        found = reports.extract_figures(spark, folder)
        assert found.columns == schemas.FIGURES.names
        rows = [(*r[:6], r["value"]) for r in found.collect()]
        assert len(rows) == len(set(rows)) > 0 and set(rows) == expected


def runs_of(rows):
    """The page of each url and run, by url and run in order."""
    best = {}
    for r in rows:
        if r["status_code"] == 200 and r["body"] and r["attempt"] <= 5 and "menu_tables.asp" not in r["url"]:
            page = (r["attempt"], r["response_id"], r["body"])
            best[r["url"], r["run_id"]] = min(page, best.get((r["url"], r["run_id"]), page))
    return {k: v[-1].decode("latin-1") for k, v in sorted(best.items())}


def plain_revisions(rows):
    out, pages = set(), runs_of(rows)
    keys = list(pages)
    for (url, run), (next_url, next_run) in zip(keys, keys[1:]):
        if url != next_url:
            continue
        old, new = ({c[:3]: c[3] for c in table_cells(pages[k])} for k in ((url, run), (url, next_run)))
        for at in old.keys() | new.keys():
            before, after = (plain_number(side[at]) if at in side else None for side in (old, new))
            if before != after:
                change = "added" if at not in old else "removed" if at not in new else "revised"
                out.add((url, next_run, run, *at, change, before, after, old.get(at), new.get(at)))
    return out


def test_figure_revisions(spark, folder):
    rows = [r for name in ("crawl_responses", "page_recrawls") for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]
    found = [tuple(r) for r in reports.figure_revisions(spark, folder).collect()]
    assert len(found) == len(set(found)) > 0 and set(found) == plain_revisions(rows)


def test_kinds_of_revision(spark):
    def page(run, *rows):
        body = "<table>" + "".join("<tr>" + "".join(f"<td>{c}" for c in row) for row in rows)
        return (run, run, "https://h/d20/t.asp", 1, 200, body.encode(), None, dt.datetime(2024, 1, run), dt.datetime(2024, 1, run), 0.1)

    crawls = [page(1, ["1,000", "2", "text"], ["9"]), page(3, ["1000", "---", "other", "4"]), page(4, ["1000", "5", "x", "4"]), page(4, ["1000", "5", "x", "4"])]
    found = figures.figure_revisions(spark.createDataFrame(crawls, schemas.CRAWL_RESPONSES))
    assert {tuple(r)[1:] for r in found.collect()} == {
        (3, 1, 1, 1, 2, "revised", 2.0, None, "2", "---"), (3, 1, 1, 1, 4, "added", None, 4.0, None, "4"),
        (3, 1, 1, 2, 1, "removed", 9.0, None, "9", None), (4, 3, 1, 1, 2, "revised", None, 5.0, "---", "5")}

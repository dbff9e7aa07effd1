"""Published figures: the cells of the crawled tables, and how they change between crawls."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableharvest.functions import urls
from tableharvest.functions.grid import table_cells
from tableharvest.operators import pages

# Digits, plain or with commas between groups of three, a sign before and decimals after.
NUMBER_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"
POSITION = ["table_pos", "row_pos", "col_pos"]
CELLS_AT_ONCE = 50_000

_CONTENT = "struct<text: string, value: double>"
_CELLS = "table_pos int, row_pos int, col_pos int, cell_text string"


def number(text: Column) -> Column:
    """The number that a cell's text states, null for any other text."""
    return F.when(text.rlike(NUMBER_PATTERN), F.replace(text, F.lit(","), F.lit("")).cast("double"))


def page_cells(best: DataFrame, *keys: str) -> DataFrame:
    """One row per table cell of each page in ``best`` (``*keys, html``), with its ``value``.

    Cells leave the parser in parts of bounded size, so a page with millions of them
    needs no more memory than its own text and one part.
    """
    key_type = ", ".join(f"{k} {best.schema[k].dataType.simpleString()}" for k in keys)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, html in enumerate(batch["html"]):
                found = table_cells(html.as_py() or "")
                for start in range(0, len(found), CELLS_AT_ONCE):
                    part = found[start : start + CELLS_AT_ONCE]
                    columns = [pa.array(c, t) for c, t in zip(zip(*part), [pa.int32()] * 3 + [pa.string()], strict=True)]
                    same = [pa.repeat(batch[k][i], len(part)) for k in keys]
                    yield pa.RecordBatch.from_arrays(same + columns, [*keys, *POSITION, "cell_text"])

    read = best.select(*keys, "html").mapInArrow(cells, f"{key_type}, {_CELLS}")
    return read.withColumn("value", number(F.col("cell_text")))


def extract_figures(decoded: DataFrame) -> DataFrame:
    """One row per cell of every table on the decoded table pages (``url, html``); menus are left out.

    ``table_pos``, ``row_pos`` and ``col_pos`` place the cell, all from 1 and with spans laid
    out.  ``value`` is null where the text is no plain number.  ``year`` and
    ``table_number`` come from the URL, null if it has none.
    """
    cells = page_cells(decoded.where(~F.contains(F.col("url"), F.lit("menu_tables.asp"))), "url")
    return cells.select(
        "url", F.nullif(F.regexp_extract("url", r"/(d[0-9]{2})/", 1), F.lit("")).alias("year"),
        urls.table_number(F.col("url")).alias("table_number"), *POSITION, "cell_text", "value")


def figure_revisions(crawl: DataFrame) -> DataFrame:
    """Figures that differ between two successive crawls of a page, position by position.

    A position counts if one side has a number there and the other has another number, a
    text or no cell.  Every page is parsed once and serves two comparisons: with the crawl
    before and with the one after.  Both sides of a position then meet in one aggregate.
    """
    best = pages.best_page_per_run(crawl)
    runs = best.select("url", "run_id").withColumn(
        "next_run_id", F.lead("run_id").over(Window.partitionBy("url").orderBy("run_id")))
    cells = page_cells(best.select("url", "run_id", F.decode("body", pages.PAGE_ENCODING).alias("html")), "url", "run_id")
    content = F.struct(F.col("cell_text").alias("text"), "value")
    nothing = F.lit(None)
    sides = cells.join(runs, ["url", "run_id"]).select("url", *POSITION, F.explode(F.array(
        F.struct(F.col("run_id").alias("run_id"), content.alias("new"), nothing.cast(_CONTENT).alias("old")),
        F.struct(F.col("next_run_id").alias("run_id"), nothing.cast(_CONTENT).alias("new"), content.alias("old")),
    )).alias("s")).select("url", *POSITION, "s.*").where(F.col("run_id").isNotNull())
    both = sides.groupBy("url", "run_id", *POSITION).agg(F.any_value("new", True).alias("new"), F.any_value("old", True).alias("old"))
    changed = both.where(~F.col("new.value").eqNullSafe(F.col("old.value")))
    before = runs.where(F.col("next_run_id").isNotNull()).select(
        "url", F.col("run_id").alias("previous_run_id"), F.col("next_run_id").alias("run_id"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    return changed.join(before, ["url", "run_id"]).select(
        "url", "run_id", "previous_run_id", *POSITION, change.alias("change"), F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"), F.col("old.text").alias("old_text"), F.col("new.text").alias("new_text"))

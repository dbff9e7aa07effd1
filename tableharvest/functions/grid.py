"""The cells of every table of an HTML page, laid out on a grid.

Pages leave cells and rows open, so the tokenizer of the standard library is driven
with one small record per open table.  A cell ends at the next cell or row of its own
table, or when its row or table ends; a table inside a cell keeps its cells and text to
itself.  Comments hold no cells, and neither do scripts and styles.

A cell stands in the first column that is free in its row: cells before it take as many
columns as their ``colspan`` says, and cells of earlier rows reach down by their
``rowspan``.  Spans end where those of browsers do.  Taken columns are kept as ranges, so
a wide span costs no more than a narrow one.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import NamedTuple

from tableharvest.functions.html import RAW_TEXT_ELEMENTS


MOST_COLUMNS, MOST_ROWS = 1000, 65534  # the widest and the longest span


class Cell(NamedTuple):
    table_pos: int
    row_pos: int
    col_pos: int
    text: list[str]


def span(value: str | None, most: int) -> int:
    """The number that a span attribute gives, ``most`` for greater ones; 1 if it is missing or no positive whole number."""
    digits = (value or "").strip().lstrip("0")
    if not (digits.isascii() and digits.isdigit()):
        return 1
    return most if len(digits) > len(str(most)) else min(int(digits), most)


class OpenTable:
    """A table whose end has not come yet."""

    def __init__(self, position: int):
        self.position, self.row, self.next_column = position, 0, 1
        self.row_open, self.cell = False, None
        self.taken: list[tuple[int, int, int]] = []  # first column, column after the last, last row

    def start_row(self) -> None:
        self.row, self.next_column, self.row_open, self.cell = self.row + 1, 1, True, None
        self.taken = [t for t in self.taken if t[2] >= self.row]

    def end_row(self) -> None:
        self.row_open, self.cell = False, None

    def start_cell(self, columns: int, rows: int) -> Cell:
        if not self.row_open:
            self.start_row()
        column = self.next_column
        for first, after, _ in sorted(t for t in self.taken if t[2] >= self.row):
            if first <= column < after:
                column = after
        self.next_column = column + columns
        if rows > 1:
            self.taken.append((column, column + columns, self.row + rows - 1))
        self.cell = Cell(self.position, self.row, column, [])
        return self.cell


class GridParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[OpenTable] = []
        self.cells: list[Cell] = []
        self.seen = 0
        self.raw = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in RAW_TEXT_ELEMENTS:
            self.raw = True
        elif tag == "table":
            self.seen += 1
            self.tables.append(OpenTable(self.seen))
        elif self.tables and tag == "tr":
            self.tables[-1].start_row()
        elif self.tables and tag in ("td", "th"):
            spans = dict(reversed(attrs))  # the first of repeated attributes counts
            self.cells.append(self.tables[-1].start_cell(
                span(spans.get("colspan"), MOST_COLUMNS), span(spans.get("rowspan"), MOST_ROWS)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML a closing slash in a start tag means nothing.
        self.handle_starttag(tag, attrs)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw = False

    def handle_endtag(self, tag: str) -> None:
        if tag in RAW_TEXT_ELEMENTS:
            self.raw = False
        elif not self.tables:
            return
        elif tag == "table":
            self.tables.pop()
        elif tag == "tr":
            self.tables[-1].end_row()
        elif tag in ("td", "th"):
            self.tables[-1].cell = None

    def handle_data(self, data: str) -> None:
        if self.tables and self.tables[-1].cell and not self.raw:
            self.tables[-1].cell.text.append(data)


def table_cells(html: str) -> list[tuple[int, int, int, str]]:
    """``table_pos, row_pos, col_pos, cell_text`` of every ``td`` and ``th`` of every table, each from 1."""
    parser = GridParser()
    parser.feed(html)
    parser.close()
    return [(*cell[:3], "".join(cell.text).strip()) for cell in parser.cells]

"""One-pass extraction of what the harvest needs from an HTML page.

Pages are not well-formed (unclosed ``a`` and ``td``, upper-case tags,
unquoted attributes), so an XML reader cannot be used.  The standard
library's tolerant tokenizer is driven with a small open-element stack that
closes elements implicitly the way the harvest needs:

- an ``a`` ends at the next ``a`` start tag or when its parent ends;
- a ``td``/``th`` ends at the next cell or row of the same table, a ``tr`` at
  the next row;
- list items, terms, options and paragraphs end at the next one of their kind;
- comments and the text of ``script`` and ``style`` hold no markup.

The result per page: the first title, every anchor with an ``href`` in
document order, and the two caption cells of a ``tableWidth`` table.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))
#: Elements whose start tag ends an open one of these, unless the element around them begins in between.
CLOSED_BY_NEXT = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "table"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "p": (frozenset(("p",)), frozenset(("td", "th", "li", "div", "table"))),
}
CAPTION_TABLE_CLASS = "tableWidth"
CAPTION_CELL_CLASS = "title"


def _first_attrs(attrs: list[tuple[str, str | None]]) -> dict[str, str | None]:
    out: dict[str, str | None] = {}
    for name, value in attrs:
        out.setdefault(name, value)
    return out


def _clean(parts: list[str] | None) -> str | None:
    if parts is None:
        return None
    text = "".join(parts).strip()
    return text or None


class _Element:
    __slots__ = ("tag", "attrs", "sinks")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.sinks: list[list[str]] = []


class PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.anchors: list[tuple[str, list[str]]] = []
        self.title: list[str] | None = None
        self.title_closed = False
        self.number_cell: list[str] | None = None
        self.description_cell: list[str] | None = None

    # element stack -------------------------------------------------------
    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _find(self, tags: frozenset[str] | set[str], stop: frozenset[str] = frozenset()) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in stop:
                return -1
        return -1

    def _in_caption_table(self) -> bool:
        return any(
            e.tag == "table" and e.attrs.get("class") == CAPTION_TABLE_CLASS for e in self.stack
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr = _first_attrs(attrs)
        if tag == "a":
            open_a = self._find({"a"})
            if open_a >= 0:
                self._pop_to(open_a)
        elif tag in ("td", "th"):
            open_cell = self._find({"td", "th"}, stop=frozenset(("table", "tr")))
            if open_cell >= 0:
                self._pop_to(open_cell)
        elif tag in CLOSED_BY_NEXT:
            closed, stop = CLOSED_BY_NEXT[tag]
            open_item = self._find(closed, stop=stop)
            if open_item >= 0:
                self._pop_to(open_item)
        elif tag == "tr":
            open_row = self._find({"tr"}, stop=frozenset(("table",)))
            if open_row >= 0:
                self._pop_to(open_row)
        if tag in VOID_ELEMENTS:
            return
        element = _Element(tag, attr)
        if tag == "a" and "href" in attr:
            parts: list[str] = []
            self.anchors.append((attr["href"] or "", parts))
            element.sinks.append(parts)
        elif tag == "title" and self.title is None:
            self.title = []
            element.sinks.append(self.title)
        elif tag == "td" and attr.get("class") == CAPTION_CELL_CLASS and self._in_caption_table():
            if "width" in attr:
                if self.number_cell is None:
                    self.number_cell = []
                    element.sinks.append(self.number_cell)
            elif self.description_cell is None:
                self.description_cell = []
                element.sinks.append(self.description_cell)
        self.stack.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        index = self._find({tag})
        if index >= 0:
            self._pop_to(index)

    def handle_data(self, data: str) -> None:
        if not self.stack or self.stack[-1].tag in RAW_TEXT_ELEMENTS:
            return
        for element in self.stack:
            for sink in element.sinks:
                sink.append(data)


def parse_page(html: str | None) -> dict | None:
    """Title, anchors and caption cells of one page; ``None`` for a null page."""
    if html is None:
        return None
    parser = PageParser()
    error = None
    try:
        parser.feed(html)
        parser.close()
    except Exception as exc:  # a page that cannot be tokenised still yields what was read
        error = f"{type(exc).__name__}: {exc}"
    anchors = [
        {"link_pos": i + 1, "href": href, "link_text": "".join(parts).strip()}
        for i, (href, parts) in enumerate(parser.anchors)
    ]
    return {
        "page_title": _clean(parser.title),
        "anchors": anchors,
        "number_cell": _clean(parser.number_cell),
        "description_cell": _clean(parser.description_cell),
        "parse_error": error,
    }

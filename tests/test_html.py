"""The page parser on markup that is not well-formed."""

from __future__ import annotations

from tableharvest.functions.html import parse_page


def test_anchors_in_document_order_with_entities_and_nested_text():
    page = parse_page(
        '<HTML><BODY><A HREF=a.asp>One <b>bold</b>&nbsp;</A>'
        '<a href="x.asp?a=1&amp;b=2">Two &amp; more</a><a name="no-href">skip</a></BODY></HTML>'
    )
    assert [(a["link_pos"], a["href"], a["link_text"]) for a in page["anchors"]] == [
        (1, "a.asp", "One bold"),
        (2, "x.asp?a=1&b=2", "Two & more"),
    ]


def test_unclosed_anchor_ends_at_next_anchor_or_parent():
    page = parse_page('<ul><li><a href="1">first<li><a href="2">second</ul><p>after</p>')
    assert [(a["href"], a["link_text"]) for a in page["anchors"]] == [("1", "first"), ("2", "second")]


def test_comment_and_script_hold_no_anchors():
    page = parse_page(
        '<script>var q = "<a href=\'x.xls\'>";</script><!-- <a href="old.xls">old</a> -->'
        '<a href="">empty</a>'
    )
    assert [(a["href"], a["link_text"]) for a in page["anchors"]] == [("", "empty")]


def test_title_is_first_title_trimmed_and_null_when_blank():
    assert parse_page("<title>  A  title \xa0</title><title>second</title>")["page_title"] == "A  title"
    assert parse_page("<TITLE> &nbsp; </TITLE>")["page_title"] is None
    assert parse_page("<p>no title</p>")["page_title"] is None


def test_caption_cells_need_exact_classes():
    page = parse_page(
        '<table class="tableWidth x"><tr><td class="title" width=1>Decoy</td></tr></table>'
        '<table class="tableWidth"><tr><td class="title x">skip<td class="title" width="80">Table 1.'
        '<td class=title>Description &amp; more</table>'
    )
    assert page["number_cell"] == "Table 1."
    assert page["description_cell"] == "Description & more"


def test_null_page():
    assert parse_page(None) is None

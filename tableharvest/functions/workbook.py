"""Metadata of an xlsx workbook read from its bytes.

Only two ZIP members are opened: ``docProps/core.xml`` for the core
properties and ``xl/workbook.xml`` for the sheet list.  They are parsed while
they are inflated and finished elements are dropped, so memory stays small
whatever their size.  Any failure gives nulls, never an error.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

# XML namespaces of the Office Open XML core-properties part.
DC = "http://purl.org/dc/elements/1.1/"
DCTERMS = "http://purl.org/dc/terms/"
CORE_PROPERTIES = "http://schemas.openxmlformats.org/package/2006/metadata/core-properties"

CORE_FIELDS = (
    ("creator", DC, "creator"),
    ("last_modified_by", CORE_PROPERTIES, "lastModifiedBy"),
    ("created", DCTERMS, "created"),
    ("modified", DCTERMS, "modified"),
    ("title", DC, "title"),
)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _finished(archive: zipfile.ZipFile, name: str) -> Iterator[tuple[list[str], ElementTree.Element]]:
    """Each element of a member when it ends, with the tags around it from the root on."""
    around: list[ElementTree.Element] = []
    with archive.open(name) as member:
        for event, element in ElementTree.iterparse(member, events=("start", "end")):
            if event == "start":
                around.append(element)
                continue
            around.pop()
            yield [e.tag for e in around], element
            if around:
                around[-1].remove(element)


def core_properties(archive: zipfile.ZipFile) -> dict[str, str | None]:
    empty = {name: None for name, _, _ in CORE_FIELDS}
    names = {f"{{{ns}}}{local}": name for name, ns, local in CORE_FIELDS}
    out: dict[str, str | None] = {}
    try:
        for around, element in _finished(archive, "docProps/core.xml"):
            if len(around) == 1 and element.tag in names:
                out.setdefault(names[element.tag], element.text or None)
    except Exception:
        return empty
    return empty | out


def sheet_count(archive: zipfile.ZipFile) -> int | None:
    try:
        return sum(
            1 for around, element in _finished(archive, "xl/workbook.xml")
            if around and _local(around[-1]) == "sheets" and _local(element.tag) == "sheet"
        )
    except Exception:
        return None


def workbook_metadata(path: str | None, content: bytes | None) -> dict:
    """Core properties and sheet count of an ``.xlsx`` path; all null otherwise."""
    out = {name: None for name, _, _ in CORE_FIELDS}
    out["number_of_sheets"] = None
    if path is None or content is None or not path.lower().endswith(".xlsx"):
        return out
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return out
    with archive:
        out.update(core_properties(archive))
        out["number_of_sheets"] = sheet_count(archive)
    return out

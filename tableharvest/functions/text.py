"""Column functions on titles and document text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squish(text: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim the ends.

    Java's ``(?U)\\s`` covers no-break spaces, tabs and line breaks.  Null stays
    null and an all-space value becomes the empty string.  Idempotent.
    """
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing blanks, tabs and line breaks."""
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def path_extension(path: Column) -> Column:
    """Lower-cased text after the last dot of a path's last segment, null without a dot."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(F.instr(name, ".") > 0, F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))


def heading_slug(heading_text: Column) -> Column:
    """Anchor slug: lower-case, keep ``[a-z0-9 -]``, spaces to hyphens, collapse and trim."""
    slug = F.regexp_replace(F.lower(heading_text), r"[^a-z0-9 \-]", "")
    slug = F.regexp_replace(slug, " ", "-")
    slug = F.regexp_replace(slug, r"-+", "-")
    return F.regexp_replace(slug, r"^-|-$", "")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse local-time text as UTC whatever the session zone; null when unparsable."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))

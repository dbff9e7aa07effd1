"""Column functions on binary payloads: signatures, validation and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OLE_MAGIC = "D0CF11E0"  # first four bytes of an OLE compound file (legacy .xls)
ZIP_MAGIC = "504B"  # "PK", first two bytes of a ZIP container (.xlsx)
DEFAULT_MIN_SIZE = 5000


def _starts_with_hex(content: Column, magic_hex: str) -> Column:
    n = len(magic_hex) // 2
    return F.coalesce(F.hex(F.substring(content, 1, n)) == F.lit(magic_hex), F.lit(False))


def is_ole(content: Column) -> Column:
    return _starts_with_hex(content, OLE_MAGIC)


def is_zip(content: Column) -> Column:
    return _starts_with_hex(content, ZIP_MAGIC)


def detected_format(content: Column) -> Column:
    """``xls`` for OLE bytes, ``xlsx`` for ZIP bytes, else ``unknown`` (also null or empty)."""
    return (
        F.when(is_ole(content), F.lit("xls"))
        .when(is_zip(content), F.lit("xlsx"))
        .otherwise(F.lit("unknown"))
    )


def signature_hex(content: Column) -> Column:
    """First up to eight bytes as upper-case hex pairs separated by spaces."""
    return F.regexp_replace(F.hex(F.substring(content, 1, 8)), r"(..)(?!$)", "$1 ")


def payload_size(content: Column) -> Column:
    return F.octet_length(content).cast("bigint")


def normalise_ext(ext: Column) -> Column:
    """Lower-case an extension hint and drop one leading dot."""
    return F.regexp_replace(F.lower(ext), r"^\.", "")


def validation_reason(content: Column, ext: Column, min_size: int = DEFAULT_MIN_SIZE) -> Column:
    """Null for an acceptable workbook, else ``too_small``, ``not_zip`` or ``bad_signature``.

    Size is tested first (exactly ``min_size`` bytes passes).  An ``xlsx`` hint
    needs the ZIP signature; any other hint, or none, accepts OLE or ZIP.
    """
    size = F.coalesce(F.octet_length(content), F.lit(0))
    hint = normalise_ext(ext)
    return (
        F.when(size < F.lit(min_size), F.lit("too_small"))
        .when(F.coalesce(hint == "xlsx", F.lit(False)),
              F.when(~is_zip(content), F.lit("not_zip")))
        .when(~(is_ole(content) | is_zip(content)), F.lit("bad_signature"))
    )


def md5_hex(content: Column) -> Column:
    return F.md5(content)


def sha256_hex(content: Column) -> Column:
    return F.sha2(content, 256)

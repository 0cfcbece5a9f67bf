"""Parsers for numbers, dates, barcodes and identifiers in extract text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..tables import MEASURE

# Text a catalogue uses for "no store ID yet".
UNDEFINED = "No Definido"

# Digits, optionally followed by '.' and zeros; the greedy leading '0*' leaves
# at least one digit, so "000" keeps a single "0".
_BARCODE = r"^0*([0-9]+)(\.0*)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c, dtype=MEASURE) -> Column:
    """Vendor number text to a decimal: every ',' is a thousands separator.

    ``'1,234.50'`` reads 1234.5.  A decimal comma is misread on purpose, as
    the source system does: ``'1.234,5'`` reads 1.2345.  Empty text and
    placeholders such as ``NA``, ``-`` or ``s/d`` read as null.
    """
    # Plain substring replacement: no regular expression per value.
    return F.replace(_col(c), F.lit(","), F.lit("")).try_cast(dtype)


def parse_dmy_date(c) -> Column:
    """Day-month-year text, padded or not (``3-1-2024``), to a date.

    Impossible dates (``31-02-2024``) and other layouts (``15/03/2024``,
    ISO text) give null.
    """
    return F.try_to_date(_col(c), "d-M-yyyy")


def strip_leading_zeros(c) -> Column:
    """Drop leading zeros but keep a lone ``0``; other text is unchanged."""
    return F.regexp_replace(_col(c), r"^0+(?=.)", "")


def normalize_barcode(c) -> Column:
    """Barcode text to canonical digits, or null.

    Digits optionally followed by ``.`` and zeros (a float rendering) keep the
    digits without leading zeros: ``'0075'`` and ``'75.0'`` both give
    ``'75'``.  Anything else, including ``'No Definido'`` and text with spaces,
    gives null.
    """
    digits = F.regexp_extract(_col(c), _BARCODE, 1)
    return F.when(digits != "", digits)


def positive_int(c) -> Column:
    """A store ID text read as a positive integer, else null.

    Null, ``'0'``, ``'No Definido'`` and any non-integer text are unmapped.
    """
    c = _col(c)
    value = c.try_cast("long")
    return F.when(c.rlike(r"^[0-9]+\z") & (value > 0), value)


def normalize_id(c) -> Column:
    """A float-typed key truncated to a long integer."""
    return _col(c).cast("double").cast("long")


def composite_key(*cols, sep: str = "|") -> Column:
    """One text key from several columns, with a separator so that
    ``(1, 23)`` and ``(12, 3)`` differ.  Any null part gives null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)

"""Text expressions: field splitting, validation patterns and folding."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# Optionally signed run of decimal digits.
INT_TEXT = r"^[+-]?[0-9]+\z"
# Optionally signed decimal number with an optional fraction ("-8.45", "51.", ".5").
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ";") -> Column:
    """Split a line on every separator.

    Quotes are ordinary text and trailing empty fields are kept, so
    ``"a;b;"`` gives three fields.
    """
    return F.split(_col(line), re.escape(sep), -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, NULL past the end."""
    return F.get(parts, i)


def is_int_text(s: Column | str) -> Column:
    """True when the text is an optionally signed decimal integer."""
    return _col(s).rlike(INT_TEXT)


def is_decimal_text(s: Column | str) -> Column:
    """True when the text is an optionally signed decimal number."""
    return _col(s).rlike(DECIMAL_TEXT)


def fold_spacing_and_case(s: Column | str) -> Column:
    """Strip outer white space, collapse inner runs to one space, lower-case.

    Accents and abbreviations are left alone, so only spellings that differ in
    case or spacing fold together.
    """
    stripped = F.regexp_replace(_col(s), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(stripped, r"\s+", " "))

"""Code texts -> integer codes and trimmed code texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, optionally followed by '.' and any digits.
_CODE = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"


def parse_code(text: Column) -> Column:
    """Integer code of a code text: ``' 00012 '`` -> 12, ``'26000.0'`` -> 26000.

    Spaces at both ends are ignored; the integer part is kept when it fits a
    signed 32-bit integer. Anything else (letters, empty, too large) is NULL.
    """
    return F.regexp_extract(F.trim(text), _CODE, 1).try_cast("int")


def code_text(text: Column) -> Column:
    """A code kept as text: spaces stripped at both ends, empty text as NULL.

    Used where codes may hold letters (budget actions such as ``20TP``).
    """
    t = F.trim(text)
    return F.when(t != "", t)


def code_fails(text: Column) -> Column:
    """True when a present, non-empty code text does not give an integer code."""
    t = F.trim(text)
    return (t != "") & parse_code(text).isNull()

"""Brazilian money text <-> decimal(18,2), as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.schema import MONEY

# A plain signed decimal number once currency marks and separators are gone.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with at most 16 digits before the point, leading zeros included.
_MONEY_NUMBER = r"^[+-]?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)\z"


def money_digits(text: Column) -> Column:
    """The money text reduced to a plain number text.

    Spaces are stripped at both ends, every ``R$`` is removed, every ``.`` is
    taken as a thousands mark and dropped, and ``,`` becomes the decimal point.
    Only ASCII spaces are stripped, so a non-breaking space stays and makes
    the text unreadable, as the source data expects.
    """
    t = F.replace(F.trim(text), F.lit("R$"), F.lit(""))
    # ',' -> '.', '.' -> deleted (translate drops chars without a counterpart)
    return F.trim(F.translate(t, ",.", "."))


def parse_brl(text: Column) -> Column:
    """decimal(18,2) of a Brazilian money text such as ``R$ 1.234,56``.

    Rounds half up to two places. Empty text, text that is not a number, and
    texts with more than 16 digits before the comma become NULL.
    """
    digits = money_digits(text)
    return F.when(digits.rlike(_MONEY_NUMBER), digits.try_cast(MONEY))


def format_brl(value: Column) -> Column:
    """Render a decimal as ``R$ 1.234.567,89`` (negative: ``R$ -1.500,50``).

    The value is cast to decimal(38,2) first, so the text is exact and
    rounding (half up) happens in the cast, never in a float.
    """
    v = value.cast("decimal(38,2)")
    grouped = F.translate(F.format_number(F.abs(v), 2), ",.", ".,")
    return F.when(v.isNotNull(), F.concat(F.lit("R$ "), F.when(v < 0, F.lit("-")).otherwise(F.lit("")), grouped))


def staging_amount(text: Column) -> Column:
    """Amount text of a CSV file as double: '.' dropped, ',' as the decimal
    point, spaces at both ends ignored; NULL when that is no plain decimal number
    (``1d``, ``0x1p3`` and ``NaN`` are none)."""
    number = F.trim(F.translate(text, ",.", "."))
    return F.when(number.rlike(_PLAIN_NUMBER), number.try_cast("double"))

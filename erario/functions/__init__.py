"""Column expressions used by every layer (all JVM-side except the name rules)."""

from erario.functions.codes import code_fails, code_text, parse_code
from erario.functions.money import format_brl, money_digits, parse_brl
from erario.functions.names import (
    fold_name,
    folded,
    header_names,
    normalized_name,
    silver_name,
    staging_name,
)
from erario.functions.periods import (
    month_index,
    period_month,
    period_year,
    reference_date,
    semester,
    valid_month,
)
from erario.functions.text import answer_text, cells_text

__all__ = [
    "answer_text",
    "cells_text",
    "code_fails",
    "code_text",
    "fold_name",
    "folded",
    "format_brl",
    "header_names",
    "money_digits",
    "month_index",
    "normalized_name",
    "parse_brl",
    "parse_code",
    "period_month",
    "period_year",
    "reference_date",
    "semester",
    "silver_name",
    "staging_name",
    "valid_month",
]

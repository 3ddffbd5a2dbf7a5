"""Result rows -> chat text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.money import format_brl

CELL_SEPARATOR = " | "
# Reply prefixes of the chat answer: found, no data, error.
FOUND_PREFIX = "✅ Resultado encontrado: "
NO_DATA_REPLY = "ℹ️ A consulta não retornou dados"
ERROR_PREFIX = "❌ Erro: "

# Text that reads as a number once commas are removed. The last form is how a
# double of ten million or more is written (1.23456785E7).
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+|[0-9]\.[0-9]+E[0-9]+)\z"


def plain_path(path: Column) -> Column:
    """A file path or name from Spark's metadata without percent-encoding."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def cells_text(*cols: Column | str) -> Column:
    """Cells joined by ' | '; a NULL cell is empty text and keeps its place."""
    cells = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(CELL_SEPARATOR, *cells)


def answer_text(text: Column) -> Column:
    """Money formatting for a text that reads as a number, else the text as is."""
    plain = F.replace(text, F.lit(","), F.lit(""))
    return F.when(plain.rlike(_NUMBER_TEXT), format_brl(plain.try_cast("decimal(38,2)"))).otherwise(text)

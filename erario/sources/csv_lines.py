"""CSV input area stored as lines: which files load, and their staging rows.

The input is one row per physical line (``caminho``, ``linha``, ``conteudo``
bytes). Files are told apart by path, so the whole load is a few
aggregations and joins keyed on the path: no file is ever read by one task
as a whole, and nothing passes through the driver.

File rules: only ``*.csv`` files (any case) directly inside ``entrada/`` are
taken. Text is Latin-1, ``;`` separated with ``"`` quotes; a final carriage
return is dropped. A file is rejected when a data line has a different
number of fields than its header, or a header (after the staging rename)
is not one of the 27 known staging names. A caller may name amount columns
that become numbers; a text in them that is no number rejects its file too.
Columns align by name, so files may order or omit columns freely.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.config import checkpoint_dir
from erario.functions.money import staging_amount
from erario.functions.names import staging_name
from erario.operators.joins import bounded_broadcast
from erario.operators.partitioning import spread_thin_input
from erario.schema import RAW_HEADERS

# Name of the input area: only CSV files directly inside it are taken.
INPUT_FOLDER = "entrada"
STAGING_NAMES = tuple(staging_name(h) for h in RAW_HEADERS)
ENCODING = "ISO-8859-1"
# Files whose column names, about 1 KB each, may be shipped to every task.
MAX_BROADCAST_FILES = 100_000

# ';' outside double quotes (an even number of quotes follows it).
_FIELD_SEPARATOR = r';(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_UNREADABLE = "data lines with unreadable amounts: "
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def line_text(content: Column) -> Column:
    """The line decoded as Latin-1, without a final carriage return."""
    return F.regexp_replace(F.decode(content, ENCODING), "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of one CSV line, quote-aware, with quotes removed ("" -> ").

    Lines without a quote character, nearly all of them, take a plain split;
    only quoted lines pay for the quote-aware pattern.
    """
    quoted = F.transform(
        F.split(text, _FIELD_SEPARATOR, -1),
        lambda f: F.when(
            f.rlike(r'^"(?s:.*)"$'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ";", -1))


def staging_column(header: Column) -> Column:
    """Staging rename of a header on executors: spaces to '_', lower, strip."""
    return F.regexp_replace(F.lower(F.replace(header, F.lit(" "), F.lit("_"))), _EDGE_SPACE, "")


def taken_path(folder: str = INPUT_FOLDER) -> str:
    """Pattern of the paths the load takes: ``<folder>/<name>.csv`` (any case)."""
    return rf"^{re.escape(folder)}/[^/]*\.(?i:csv)\z"


def _parsed(csv_lines: DataFrame) -> DataFrame:
    csv_lines = spread_thin_input(csv_lines, in_turn=True)
    return csv_lines.select("caminho", "linha", split_fields(line_text(F.col("conteudo"))).alias("campos"))


def _headers(parsed: DataFrame) -> DataFrame:
    """Staging names of every file's columns, in file order."""
    return parsed.where(F.col("linha") == 1).select("caminho", F.transform("campos", staging_column).alias("nomes"))


def _with_names(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines with the column names of their file. ``files`` is computed
    once and broadcast after a check of its size, so lines are not shuffled and
    one huge file is not gathered into one task."""
    checkpoint_dir(files.sparkSession)
    return parsed.where(F.col("linha") > 1).join(bounded_broadcast(files.checkpoint(), MAX_BROADCAST_FILES), "caminho")


def _unread_amounts(parsed: DataFrame, headers: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Per file: data lines with a text in an amount column that is no number."""
    fields = [F.get("campos", F.array_position("nomes", F.lit(c)).cast("int") - 1) for c in amounts]
    unread = F.exists(F.array(*fields), lambda v: v.isNotNull() & (v != "") & staging_amount(v).isNull())
    return _with_names(parsed, headers).groupBy("caminho").agg(F.count_if(unread).alias("ilegiveis"))


def file_report(csv_lines: DataFrame, input_folder: str = INPUT_FOLDER, amounts: Sequence[str] = ()) -> DataFrame:
    """Status of every file: ``loaded`` (with its data line count), ``ignored``
    or ``rejected`` (with the reason). Paths are relative to the input area's
    parent, e.g. ``entrada/202503_gastos.csv``. ``amounts`` are the staging
    names of columns that must hold numbers; with them, ``ilegiveis`` counts the
    data lines in which one doesn't, NULL for files rejected or ignored anyway."""
    parsed = _parsed(csv_lines)
    files = csv_lines.select("caminho").distinct()
    headers = _headers(parsed)
    data = (
        parsed.where(F.col("linha") > 1)
        .groupBy("caminho")
        .agg(
            F.count(F.lit(1)).alias("dados"),
            F.min(F.size("campos")).alias("min_campos"),
            F.max(F.size("campos")).alias("max_campos"),
        )
    )
    known = F.array(*[F.lit(n) for n in STAGING_NAMES])
    joined = files.join(headers, "caminho", "left").join(data, "caminho", "left")
    if amounts:
        joined = joined.join(_unread_amounts(parsed, headers, amounts), "caminho", "left")
    else:
        joined = joined.withColumn("ilegiveis", F.lit(0))
    taken = F.col("caminho").rlike(taken_path(input_folder))
    width = F.size("nomes")
    unknown = F.filter("nomes", lambda n: ~F.array_contains(known, n))
    # a repeated header gets a suffix from the loader, so it is unknown too
    repeated = F.size(F.array_distinct("nomes")) != width
    bad_width = F.col("dados").isNotNull() & ((F.col("min_campos") != width) | (F.col("max_campos") != width))
    status = (
        F.when(~taken, F.lit("ignored"))
        .when(F.col("nomes").isNull(), F.lit("rejected"))
        .when(F.size(unknown) > 0, F.lit("rejected"))
        .when(repeated, F.lit("rejected"))
        .when(bad_width, F.lit("rejected"))
        .when(F.col("ilegiveis") > 0, F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    motivo = (
        F.when(~taken, F.lit(f"not a .csv file directly in {input_folder}/"))
        .when(F.col("nomes").isNull(), F.lit("no header line"))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown columns: "), F.array_join(unknown, ", ")))
        .when(repeated, F.lit("repeated column names"))
        .when(
            bad_width,
            F.concat(
                F.lit("data lines with "), F.col("min_campos").cast("string"), F.lit(" to "),
                F.col("max_campos").cast("string"), F.lit(" fields; header has "), width.cast("string"),
            ),
        )
        .when(F.col("ilegiveis") > 0, F.concat(F.lit(_UNREADABLE), F.col("ilegiveis").cast("string")))
    )
    report = joined.select(
        "caminho",
        status.alias("status"),
        F.when(status == "loaded", F.coalesce(F.col("dados"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("linhas"),
        motivo.alias("motivo"),
        F.when((status == "loaded") | motivo.startswith(_UNREADABLE), F.coalesce("ilegiveis", F.lit(0)).cast("bigint")).alias("ilegiveis"),
    )
    return report if amounts else report.drop("ilegiveis")


def staging_rows(csv_lines: DataFrame, loaded_at: dt.datetime | None = None,
                 input_folder: str = INPUT_FOLDER, amounts: Sequence[str] = (), report: DataFrame | None = None) -> DataFrame:
    """Data lines of the loaded files as staging rows. ``report`` is their stored
    :func:`file_report`, if the caller has it; without it the lines are checked here.

    Columns: the 27 staging names (text, those of ``amounts`` double; empty
    fields and absent columns as NULL), ``load_timestamp`` and
    ``source_file_name`` (base name).
    """
    loaded = (file_report(csv_lines, input_folder, amounts) if report is None else report).where(F.col("status") == "loaded").select("caminho")
    parsed = _parsed(csv_lines)
    rows = _with_names(parsed, _headers(parsed).join(loaded, "caminho"))
    by_name = F.map_from_arrays(F.col("nomes"), F.col("campos"))
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    cols = []
    for name in STAGING_NAMES:
        v = F.try_element_at(by_name, F.lit(name))
        text = F.when(v != "", v)
        cols.append((staging_amount(text) if name in amounts else text).alias(name))
    return rows.select(
        *cols,
        stamp.alias("load_timestamp"),
        F.substring_index(F.col("caminho"), "/", -1).alias("source_file_name"),
    )

"""Bronze -> silver: name normalisation and the typed projection.

Name rules run once on the driver over the schema; value rules are column
expressions evaluated on executors. The whole step is one ``select`` with no
shuffle, so Catalyst prunes every column a later query does not use.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.codes import parse_code
from erario.functions.money import parse_brl, staging_amount
from erario.functions.names import normalized_name, silver_name, staging_name
from erario.functions.periods import period_month, period_year
from erario.functions.text import plain_path
from erario.schema import BRONZE_DAY_COLUMNS, PERIOD_COLUMN

log = logging.getLogger(__name__)

PROCESSING_COLUMN = "dt_processamento"


def _check_names(names: list[str], what: str) -> None:
    empty = [i for i, n in enumerate(names) if not n]
    if empty:
        raise ValueError(f"{what}: empty column name at position(s) {empty}")
    counts = {n: names.count(n) for n in set(names)}
    dups = sorted(n for n, k in counts.items() if k > 1)
    if dups:
        raise ValueError(f"{what}: colliding column names {dups}")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the normalising rule, in one projection."""
    names = [normalized_name(c) for c in df.columns]
    _check_names(names, "normalised names")
    return df.toDF(*names)


def find_period_column(columns: list[str]) -> str:
    """The posting period column among normalised names.

    The exact name first, then the first name holding ``ano``, ``mes`` and
    ``lancamento``, then the first holding ``ano`` and ``mes``, else the
    first column (with a warning).
    """
    if PERIOD_COLUMN in columns:
        return PERIOD_COLUMN
    for wanted in (("ano", "mes", "lancamento"), ("ano", "mes")):
        for c in columns:
            if all(w in c for w in wanted):
                return c
    if not columns:
        raise ValueError("no columns to take the period from")
    log.warning("No period column found; using the first column %r", columns[0])
    return columns[0]


def typed_column(name: str, value: Column, kind: str = "string") -> Column:
    """Silver value of a column by its silver name: vl_ money, cd_ code, else as
    is. Only text is read as Brazilian money; an amount that is a number already
    (``kind`` is its Spark type) is cast."""
    if name.startswith("vl_"):
        return (parse_brl(value) if kind == "string" else value.try_cast("decimal(18,2)")).alias(name)
    if name.startswith("cd_"):
        return parse_code(value).alias(name)
    return value.alias(name)


def to_silver(bronze_rows: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Typed silver rows from bronze rows, one output row per input row.

    Columns keep their order under their silver names; ``ano`` and ``mes``
    (from the period text) and ``dt_processamento`` (one instant for the
    whole run) follow, replacing same-named columns in place. Extraction day
    columns are not carried.
    """
    df = bronze_rows.drop(*[c for c in BRONZE_DAY_COLUMNS if c in bronze_rows.columns])
    normalized = [normalized_name(c) for c in df.columns]
    _check_names(normalized, "normalised names")
    period_source = df.columns[normalized.index(find_period_column(normalized))]
    period = F.col(f"`{period_source}`")

    derived = {
        "ano": period_year(period).alias("ano"),
        "mes": period_month(period).alias("mes"),
        PROCESSING_COLUMN: (
            F.lit(processed_at).cast("timestamp") if processed_at is not None else F.current_timestamp()
        ).alias(PROCESSING_COLUMN),
    }
    out: list[Column] = []
    names: list[str] = []
    for raw, norm in zip(df.columns, normalized):
        name = silver_name(norm)
        if name in derived:
            out.append(derived.pop(name))
        else:
            out.append(typed_column(name, F.col(f"`{raw}`"), df.schema[raw].dataType.simpleString()))
        names.append(name)
    for name, expr in derived.items():
        out.append(expr)
        names.append(name)
    _check_names(names, "silver names")
    return df.select(*out)


# ---------------------------------------------------------------- single steps
# The steps below are the pieces :func:`to_silver` fuses into one projection,
# for callers that clean tables of other shapes.


def staging_headers(df: DataFrame) -> DataFrame:
    """Rename columns by the staging rule (spaces to '_', lower-case, strip);
    accents and punctuation stay."""
    names = [staging_name(c) for c in df.columns]
    _check_names(names, "staging names")
    return df.toDF(*names)


def load_audit_columns(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add ``load_timestamp`` (one instant) and ``source_file_name`` (base
    name of the file each row was read from) to a file-based DataFrame."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.select("*", stamp.alias("load_timestamp"), plain_path(F.col("_metadata.file_name")).alias("source_file_name"))


def staging_amount_to_double(df: DataFrame, column: str = "valor_empenhado") -> DataFrame:
    """Opt-in staging conversion of one amount column to double: '.' dropped,
    ',' as the decimal point; unreadable text becomes NULL. No-op when the
    column is absent. A load of CSV files rejects such a file instead: name the
    column in ``amounts`` of :func:`erario.plans.ingestion.csv_to_staging`."""
    if column not in df.columns:
        return df
    return df.withColumn(column, staging_amount(F.col(f"`{column}`")))


def abbreviate_columns(df: DataFrame) -> DataFrame:
    """Rename normalised columns to silver names (codigo/nome/valor shortened)."""
    names = [silver_name(c) for c in df.columns]
    _check_names(names, "silver names")
    return df.toDF(*names)


def period_split(df: DataFrame, column: str | None = None) -> DataFrame:
    """Add integer ``ano`` and ``mes`` from the period column (found by
    :func:`find_period_column` when not given), replacing same-named columns."""
    source = column or find_period_column(df.columns)
    period = F.col(f"`{source}`")
    return df.withColumns({"ano": period_year(period), "mes": period_month(period)})


def processing_timestamp(df: DataFrame, name: str = PROCESSING_COLUMN, now: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one run time (``dt_processamento`` or ``dt_carga``)."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn(name, stamp)


def parse_brl_amounts(df: DataFrame, prefix: str = "vl_") -> DataFrame:
    """Every ``prefix`` text column read as Brazilian money, decimal(18,2);
    columns that are already numeric are cast directly."""
    cols = []
    for f in df.schema.fields:
        if not f.name.startswith(prefix):
            cols.append(F.col(f"`{f.name}`"))
        elif f.dataType.simpleString() == "string":
            cols.append(parse_brl(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`").try_cast("decimal(18,2)").alias(f.name))
    return df.select(*cols)


def cast_code_columns(df: DataFrame, prefix: str = "cd_") -> DataFrame:
    """Every ``prefix`` column as an integer code (NULL when not a code)."""
    cols = [
        parse_code(F.col(f"`{c}`").cast("string")).alias(c) if c.startswith(prefix) else F.col(f"`{c}`")
        for c in df.columns
    ]
    return df.select(*cols)


def typed_projection(df: DataFrame) -> DataFrame:
    """Abbreviate names, then type vl_ and cd_ columns by their new names, in
    one projection; other columns, the column order and the rows are kept."""
    names = [silver_name(c) for c in df.columns]
    _check_names(names, "silver names")
    return df.select(*[typed_column(n, F.col(f"`{c}`"), df.schema[c].dataType.simpleString()) for c, n in zip(df.columns, names)])

"""Data-quality reports: what the cleaning rules do to raw texts, which texts
they reject, repeated loads and rows, late postings, and keys that break the
star schema.

Rule reports work on distinct texts: the raw rows are unpivoted and reduced
with a map-side distinct before anything is computed per text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.codes import code_fails, parse_code
from erario.functions.money import format_brl, parse_brl
from erario.functions.names import header_names
from erario.functions.periods import period_month, period_year, valid_month
from erario.functions.text import cells_text
from erario.operators.joins import bounded_broadcast
from erario.plans.reports import total
from erario.schema import (
    BRONZE_AMOUNTS,
    BRONZE_CODES,
    BRONZE_DAY_COLUMNS,
    DIMENSIONS,
    FACT_COLUMNS,
    MEASURES,
    PERIOD_COLUMN,
)


def _values(df: DataFrame, columns: Sequence[str], value: str = "texto", name: str = "coluna") -> DataFrame:
    """One row per (row, column): the column's name and its value."""
    return df.unpivot([], list(columns), name, value)


def _distinct_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _values(df, columns).select("texto").distinct()


def parse_brl_amounts(bronze: DataFrame) -> DataFrame:
    """Every distinct amount text of bronze and the decimal silver gives it."""
    return _distinct_texts(bronze, BRONZE_AMOUNTS).select("texto", parse_brl(F.col("texto")).alias("valor"))


def cast_code_columns(bronze: DataFrame) -> DataFrame:
    """Every distinct code text of bronze and the integer code silver gives it."""
    return _distinct_texts(bronze, BRONZE_CODES).select("texto", parse_code(F.col("texto")).alias("codigo"))


def period_split(bronze: DataFrame) -> DataFrame:
    """Every distinct period text and the (ano, mes) silver takes from it."""
    texts = bronze.select(F.col(PERIOD_COLUMN).alias("texto")).distinct()
    return texts.select("texto", period_year(F.col("texto")).alias("ano"), period_month(F.col("texto")).alias("mes"))


def amount_parse_quarantine(bronze: DataFrame) -> DataFrame:
    """One row per present amount text that does not read as money, with the
    row's load and extraction day; NULL and blank texts are missing, not bad."""
    ids = ["source_file_name", "load_timestamp", *BRONZE_DAY_COLUMNS]
    values = bronze.unpivot(ids, list(BRONZE_AMOUNTS), "coluna", "texto")
    bad = (F.trim(F.col("texto")) != "") & parse_brl(F.col("texto")).isNull()
    return values.where(bad).select(*ids, "coluna", "texto")


def code_parse_failures(bronze: DataFrame) -> DataFrame:
    """Code texts that give no integer code, per column, with their row counts."""
    values = _values(bronze, BRONZE_CODES)
    return values.where(code_fails(F.col("texto"))).groupBy("coluna", "texto").agg(F.count(F.lit(1)).alias("linhas"))


def period_parse_failures(bronze: DataFrame) -> DataFrame:
    """Period texts with no valid year and month (1..12), with row counts."""
    counts = bronze.groupBy(F.col(PERIOD_COLUMN).alias("texto")).agg(F.count(F.lit(1)).alias("linhas"))
    split = counts.select(
        "texto", period_year(F.col("texto")).alias("ano"), period_month(F.col("texto")).alias("mes"), "linhas"
    )
    ok = F.col("ano").isNotNull() & F.col("mes").isNotNull() & valid_month(F.col("mes"))
    return split.where(~F.coalesce(ok, F.lit(False)))


def column_quality_profile(silver: DataFrame, skip: Sequence[str] = ("dt_processamento",)) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every silver column.

    One pass: silver is unpivoted into narrow (column, value as text) rows
    and counted per pair with map-side combine, so only distinct values per
    task are shuffled; a second, tiny aggregation folds the pairs into one
    row per column. Text is exact for every silver type (decimals have a
    fixed scale, and timestamps count as microseconds, because an hour that the
    clocks repeat reads the same twice), so distinct texts are distinct values.
    """
    cols = [c for c in silver.columns if c not in skip]
    exact = lambda c: F.unix_micros(F.col(f"`{c}`")) if silver.schema[c].dataType == T.TimestampType() else F.col(f"`{c}`")
    values = silver.select([exact(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "coluna", "v")
    per_value = values.groupBy("coluna", "v").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("coluna").agg(
        F.sum("n").alias("linhas"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulos"),
        F.count("v").alias("distintos"),
    )
    names = silver.sparkSession.createDataFrame([(c,) for c in cols], "coluna string")
    return names.join(per_column, "coluna", "left").select(
        "coluna",
        F.coalesce(F.col("linhas"), F.lit(0)).cast("bigint").alias("linhas"),
        F.coalesce(F.col("nulos"), F.lit(0)).cast("bigint").alias("nulos"),
        F.coalesce(F.col("distintos"), F.lit(0)).cast("bigint").alias("distintos"),
    )


def reload_duplicate_files(bronze: DataFrame) -> DataFrame:
    """Files loaded more than once (more than one distinct load time)."""
    return (
        bronze.groupBy(F.col("source_file_name").alias("arquivo"))
        .agg(
            F.count_distinct("load_timestamp").alias("cargas"),
            F.count(F.lit(1)).alias("linhas"),
            F.min("load_timestamp").alias("primeira_carga"),
            F.max("load_timestamp").alias("ultima_carga"),
        )
        .where(F.col("cargas") > 1)
    )


def duplicate_row_groups(bronze: DataFrame) -> DataFrame:
    """Per file load and extraction day: how many row values repeat, and the
    extra rows they add. Rows are equal when every column is (NULL = NULL).

    One pass that shuffles no row in full width: the texts of a row travel as the SHA-256
    digest of their lengths and bytes, which tells NULL from empty text and where each
    text ends. Columns of other types are grouped as they are.
    """
    keys = ["source_file_name", "load_timestamp", *BRONZE_DAY_COLUMNS]
    texts = [F.col(f"`{c}`") for c, kind in bronze.dtypes if kind == "string" and c not in keys]
    others = [F.col(f"`{c}`") for c, kind in bronze.dtypes if kind != "string" and c not in keys]
    coded = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]
    digest = F.unhex(F.sha2(F.concat(F.lit(""), *coded), 256))
    repeated = bronze.groupBy(*keys, *others, digest.alias("_texts")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("grupos"),
        F.sum(F.col("_n") - 1).alias("linhas_extras"),
    )


def late_rows(bronze: DataFrame, limite: int = 3) -> DataFrame:
    """Each posting landed more than ``limite`` months after its period, with
    its load, extraction day, period and delay (a row-wise filter, so it also
    runs on a stream)."""
    ano = period_year(F.col(PERIOD_COLUMN))
    mes = period_month(F.col(PERIOD_COLUMN))
    landed = F.col("year").try_cast("bigint") * 12 + F.col("month").try_cast("bigint")
    rows = bronze.select("source_file_name", "load_timestamp", *BRONZE_DAY_COLUMNS, ano.alias("ano"), mes.alias("mes"))
    rows = rows.where(F.col("ano").isNotNull() & valid_month(F.col("mes")))
    rows = rows.withColumn("atraso_meses", (landed - (F.col("ano").cast("bigint") * 12 + F.col("mes"))).try_cast("int"))
    return rows.where(F.col("atraso_meses") > limite)


def late_postings(bronze: DataFrame, limite: int = 3) -> DataFrame:
    """Postings landed more than ``limite`` months after their period,
    counted per file load, extraction day and period."""
    return (
        late_rows(bronze, limite)
        .groupBy("source_file_name", "load_timestamp", *BRONZE_DAY_COLUMNS, "ano", "mes", "atraso_meses")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def code_name_pairs(silver: DataFrame, *also: Column) -> DataFrame:
    """(dimensao, codigo, nome) of the four code dimensions for every row, after the columns ``also``."""
    parts = ", ".join(f"'{d.tag}', `{d.code}`, `{d.name}`" for d in DIMENSIONS)
    return silver.select(*also, F.expr(f"stack({len(DIMENSIONS)}, {parts}) as (dimensao, codigo, nome)"))


def code_name_conflicts(silver: DataFrame) -> DataFrame:
    """Codes with more than one distinct name, per dimension, names sorted.

    Pairs are made distinct first, so each group holds only its distinct
    names, never its rows.
    """
    pairs = code_name_pairs(silver).where(F.col("codigo").isNotNull() & F.col("nome").isNotNull()).distinct()
    return (
        pairs.groupBy("dimensao", "codigo")
        .agg(F.count(F.lit(1)).alias("quantidade"), F.sort_array(F.collect_list("nome")).alias("nomes"))
        .where(F.col("quantidade") > 1)
    )


def orphan_fact_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact ids missing from their dimension, with rows and paid total.

    The fact is summed per (dimension, id) first; only those few rows meet
    the dimension ids in an anti join.
    """
    parts = ", ".join(f"'{d.tag}', `{d.key}`" for d in DIMENSIONS)
    keyed = fact.selectExpr(f"stack({len(DIMENSIONS)}, {parts}) as (dimensao, id)", "vl_pago_r")
    per_id = (
        keyed.where(F.col("id").isNotNull())
        .groupBy("dimensao", "id")
        .agg(F.count(F.lit(1)).alias("linhas"), total("vl_pago_r", "total_pago"))
    )
    known = None
    for d in DIMENSIONS:
        ids = dims[d.table].select(F.lit(d.tag).alias("dimensao"), F.col(d.key).alias("id")).where(F.col("id").isNotNull())
        known = ids if known is None else known.unionByName(ids)
    known = bounded_broadcast(known.distinct())
    return per_id.join(known, on=["dimensao", "id"], how="left_anti").select("dimensao", "id", "linhas", "total_pago")


def bronze_day_summary(bronze: DataFrame) -> DataFrame:
    """Rows, files, loads and load-time range of each extraction day."""
    return bronze.groupBy(*BRONZE_DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("source_file_name").alias("arquivos"),
        F.count_distinct("source_file_name", "load_timestamp").alias("cargas"),
        F.min("load_timestamp").alias("primeira_carga"),
        F.max("load_timestamp").alias("ultima_carga"),
    )


def column_name_rules(csv_lines: DataFrame) -> DataFrame:
    """Each distinct raw header and its staging, normalised and silver names.

    Headers are line 1 of each file, decoded as Latin-1 with a final carriage
    return dropped, split on ';'. The name rules run (in Python) only on the
    distinct header texts.
    """
    header_line = F.regexp_replace(F.decode(F.col("conteudo"), "ISO-8859-1"), "\r$", "")
    headers = (
        csv_lines.where(F.col("linha") == 1)
        .select(F.explode(F.split(header_line, ";", -1)).alias("cabecalho"))
        .distinct()
    )
    named = headers.select("cabecalho", header_names(F.col("cabecalho")).alias("n"))
    return named.select("cabecalho", "n.nome_staging", "n.nome_normalizado", "n.nome_silver")


def format_brl_values(fact: DataFrame) -> DataFrame:
    """Every distinct amount of the fact rendered as Brazilian money text."""
    values = _values(fact, MEASURES, value="valor").select("valor").distinct()
    return values.select("valor", format_brl(F.col("valor")).alias("texto"))


def rows_as_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each row as one line: cells joined by ' | ', NULL cells as empty text."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(cells_text(*cols).alias("texto"))


def fact_rows_as_text(fact: DataFrame) -> DataFrame:
    """The fact's rows as text lines, without the load timestamp."""
    return rows_as_text(fact, [c for c in FACT_COLUMNS if c != "dt_carga"])

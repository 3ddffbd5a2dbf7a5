"""Ad hoc read-only SQL over gold and the one-line chat answer.

A question's SQL text is checked by Spark's own parser before anything
runs: only a single query is accepted (no DDL, DML, commands or several
statements), and script transforms, reflective function calls and direct
file paths are refused. This guards against mistakes; it is not a sandbox.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import format_brl as brl_text
from erario.functions.text import ERROR_PREFIX, FOUND_PREFIX, NO_DATA_REPLY, answer_text, cells_text
from erario.plans.questions import DEFAULT_ROW_LIMIT, default_row_limit

# Data source prefixes that would let a query read files by path.
_FILE_SOURCES = ("parquet", "csv", "json", "orc", "text", "avro", "delta", "binaryfile", "jdbc")
_REFUSED_PLAN = [
    (re.compile(r"ScriptTransformation"), "script transforms are not allowed"),
    (re.compile(r"'(reflect|java_method|try_reflect)\(", re.IGNORECASE), "reflective calls are not allowed"),
    (
        re.compile(r"UnresolvedRelation \[(" + "|".join(_FILE_SOURCES) + r"), ", re.IGNORECASE),
        "reading files by path is not allowed",
    ),
]


class NotAQuery(ValueError):
    """The SQL text is empty, not a single query, or uses a refused feature."""


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds inside the ``with`` block only."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def check_read_only(spark: SparkSession, sql: str) -> str:
    """The trimmed SQL text when it is one read-only query; else NotAQuery."""
    text = (sql or "").strip().rstrip(";").strip()
    if not text:
        raise NotAQuery("empty SQL text")
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        plan = parser.parseQuery(text)
    except Exception as e:  # the JVM parse error, whatever its wrapper
        raise NotAQuery(f"not a single query: {e}") from None
    with _setting(spark, "spark.sql.debug.maxToStringFields", str(2**31 - 1)):  # wide selects are printed whole
        tree = plan.toString()
    for pattern, reason in _REFUSED_PLAN:
        if pattern.search(tree):
            raise NotAQuery(reason)
    return text


def register_gold_views(tables: dict[str, DataFrame]) -> None:
    """Expose gold tables to SQL under their model names (session scoped)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def gold_sql(spark: SparkSession, sql: str, database: str | None = None,
             limit: int | str | None = None) -> DataFrame:
    """Run one checked read-only query and return its rows.

    ``database`` becomes the default database while the query is analysed,
    and the caller's is restored afterwards; session views registered by
    :func:`register_gold_views` take precedence over its tables of the same
    name. ``limit`` optionally caps rows.
    """
    text = check_read_only(spark, sql)
    previous = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        with _setting(spark, "spark.sql.runSQLOnFiles", "false"):  # whatever name a file format goes by
            df = spark.sql(text)
    finally:
        if database:
            spark.catalog.setCurrentDatabase(previous)
    return default_row_limit(df, limit) if limit is not None else df


def query_answer(result: DataFrame) -> DataFrame:
    """The chat reply to a query result: one row, column ``resposta``.

    Only the first row counts (an ordered result keeps its order). Its cells
    are joined by ' | '; a text that reads as a number is shown as money.
    With no rows the reply says no data was found.
    """
    first = result.limit(1).select(cells_text(*result.columns).alias("texto"))
    summary = first.agg(F.count(F.lit(1)).alias("n"), F.max("texto").alias("texto"))
    reply = F.when(F.col("n") == 0, F.lit(NO_DATA_REPLY)).otherwise(
        F.concat(F.lit(FOUND_PREFIX), answer_text(F.col("texto")))
    )
    return summary.select(reply.alias("resposta"))


def error_answer(spark: SparkSession, error: Exception) -> DataFrame:
    message = str(error) or type(error).__name__
    return spark.createDataFrame([(ERROR_PREFIX + message,)], "resposta string")


def question_answer(spark: SparkSession, sql: str, database: str | None = None) -> DataFrame:
    """Run a question's generated SQL over gold and reply with its first row.

    The reply is one message, so it is evaluated here: SQL that is refused,
    fails analysis or fails while running gives the error reply instead.
    """
    try:
        result = gold_sql(spark, sql, database, limit=DEFAULT_ROW_LIMIT)
        reply = query_answer(result).first()["resposta"]
    except Exception as e:  # any refusal or engine error becomes the error reply
        return error_answer(spark, e)
    return spark.createDataFrame([(reply,)], "resposta string")


def format_brl(df: DataFrame, columns: list[str]) -> DataFrame:
    """Render the given columns as Brazilian money text.

    Numeric columns are formatted exactly from their decimal value. Text
    columns are read as numbers once commas are dropped; text that is not a
    number is left unchanged.
    """
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if c not in columns:
            out.append(col)
        elif types[c] == "string":
            out.append(answer_text(col).alias(c))
        else:
            out.append(brl_text(col).alias(c))
    return df.select(*out)


def row_to_text(df: DataFrame) -> DataFrame:
    """Each row as one line: cells joined by ' | ', NULL cells as empty text."""
    return df.select(cells_text(*df.columns).alias("texto"))

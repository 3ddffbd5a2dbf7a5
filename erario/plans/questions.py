"""Ready-made spending questions over the gold fact.

Filters on ``ano``/``mes`` prune fact partitions (or row groups of a flat
table); aggregation happens before any join, so only one row per group
meets a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.joins import bounded_broadcast, one_name_per_id
from erario.schema import FACT_COLUMNS

DEFAULT_ROW_LIMIT = 100
ALL_ROWS = "all"


def _exact_sum(col: str, alias: str) -> Column:
    """Sum of a decimal(18,2) measure: decimal(28,2), exact, NULLs skipped."""
    return F.sum(F.col(col)).cast("decimal(28,2)").alias(alias)


def total_paid_in_year(fact: DataFrame, year: int = 2025, measure: str = "vl_pago_r") -> DataFrame:
    """One row: the total paid in ``year`` (NULL when nothing matches)."""
    return fact.where(F.col("ano") == year).agg(_exact_sum(measure, "total_pago"))


def committed_in_month(fact: DataFrame, month: int = 11, year: int | None = None) -> DataFrame:
    """One row: the total committed in ``month`` (of ``year`` when given)."""
    cond = F.col("mes") == month
    if year is not None:
        cond = cond & (F.col("ano") == year)
    return fact.where(cond).agg(_exact_sum("vl_empenhado_r", "total_empenhado"))


def default_row_limit(df: DataFrame, n: int | str | None = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Cap a result at ``n`` rows (100 by default); ``'all'`` or None keeps all."""
    if n is None or (isinstance(n, str) and n.lower() == ALL_ROWS):
        return df
    return df.limit(int(n))


def month_expenses(fact: DataFrame, month: int = 1, year: int | None = None,
                   limit: int | str | None = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Fact rows of one month ordered by every column (NULLs first), capped.

    Ordering on all columns makes the cap repeatable; Spark runs it as a
    per-task top-k (TakeOrderedAndProject), never a full sort.
    """
    cond = F.col("mes") == month
    if year is not None:
        cond = cond & (F.col("ano") == year)
    ordered = fact.where(cond).select(*FACT_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in FACT_COLUMNS])
    return default_row_limit(ordered, limit)


def rank_order(total: str, key: str) -> list[Column]:
    """Largest total first; ties to the smaller key; NULL key and NULL totals last."""
    return [
        F.col(key).isNull().asc(),
        F.col(total).isNull().asc(),
        F.col(total).desc(),
        F.col(key).asc(),
    ]


def top_agencies(fact: DataFrame, dim_orgao: DataFrame, year: int = 2025, k: int = 10,
                 measure: str = "vl_pago_r") -> DataFrame:
    """The ``k`` agencies that paid most in ``year``, with posicao and a name.

    Aggregates first, keeps the top k, then left-joins one name per id, so no
    agency is dropped for lacking a dimension row nor repeated for having two.
    """
    totals = fact.where(F.col("ano") == year).groupBy("id_orgao").agg(_exact_sum(measure, "total_pago"))
    top = totals.orderBy(*rank_order("total_pago", "id_orgao")).limit(k)
    ranked = top.withColumn("posicao", F.row_number().over(Window.orderBy(*rank_order("total_pago", "id_orgao"))))
    names = bounded_broadcast(one_name_per_id(dim_orgao, "id_orgao", "nome_orgao"))
    return (
        ranked.join(names, on="id_orgao", how="left")
        .select(F.col("posicao").cast("int"), "id_orgao", "nome_orgao", "total_pago")
        .orderBy("posicao")
    )

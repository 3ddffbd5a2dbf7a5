"""Spending reports over the gold fact.

Every report aggregates with partial (map-side) aggregation first, so a hot
agency holding a large share of the rows is pre-summed inside each task and
only one row per group and task is shuffled. Windows and self-joins run on
the aggregated rows only (one row per agency and month at most), never on
raw postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.config import checkpoint_dir
from erario.functions.periods import month_index, semester, valid_month
from erario.plans.questions import rank_order
from erario.operators.joins import bounded_broadcast
from erario.schema import FACT_COLUMNS, MONEY_SUM

# Fact measure -> report column of its total.
TOTAL_NAMES = {
    "vl_empenhado_r": "total_empenhado",
    "vl_liquidado_r": "total_liquidado",
    "vl_pago_r": "total_pago",
    "vl_restos_a_pagar_inscritos_r": "total_rp_inscritos",
    "vl_restos_a_pagar_cancelado_r": "total_rp_cancelado",
    "vl_restos_a_pagar_pagos_r": "total_rp_pagos",
}


def total(col: str | Column, alias: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM).alias(alias)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def monthly_totals_by_agency(fact: DataFrame) -> DataFrame:
    """Every measure's total and the row count per (ano, mes, id_orgao)."""
    return fact.groupBy("ano", "mes", "id_orgao").agg(
        *[total(m, name) for m, name in TOTAL_NAMES.items()],
        F.count(F.lit(1)).alias("linhas"),
    )


def execution_rates_by_agency_year(fact: DataFrame) -> DataFrame:
    """Committed, verified and paid per (ano, id_orgao) and the two rates."""
    sums = fact.groupBy("ano", "id_orgao").agg(
        total("vl_empenhado_r", "total_empenhado"),
        total("vl_liquidado_r", "total_liquidado"),
        total("vl_pago_r", "total_pago"),
    )
    return sums.select(
        "ano", "id_orgao", "total_empenhado", "total_liquidado", "total_pago",
        _ratio(F.col("total_liquidado"), F.col("total_empenhado")).alias("taxa_liquidacao"),
        _ratio(F.col("total_pago"), F.col("total_empenhado")).alias("taxa_pagamento"),
    )


def year_over_year_by_agency(fact: DataFrame) -> DataFrame:
    """Paid per (id_orgao, ano) against the same agency's previous year."""
    yearly = fact.where(F.col("ano").isNotNull()).groupBy("id_orgao", "ano").agg(total("vl_pago_r", "total_pago"))
    w = Window.partitionBy("id_orgao").orderBy("ano")
    prev = yearly.select(
        "id_orgao", "ano", "total_pago",
        F.when(F.lag("ano").over(w) == F.col("ano") - 1, F.lag("total_pago").over(w)).alias("total_pago_anterior"),
    )
    return prev.select(
        "id_orgao", "ano", "total_pago", "total_pago_anterior",
        _ratio(F.col("total_pago") - F.col("total_pago_anterior"), F.col("total_pago_anterior")).alias("variacao"),
    )


def cumulative_paid_by_month(fact: DataFrame) -> DataFrame:
    """Paid per month and its running total within (id_orgao, ano)."""
    monthly = (
        fact.where(F.col("ano").isNotNull() & F.col("mes").isNotNull())
        .groupBy("id_orgao", "ano", "mes")
        .agg(total("vl_pago_r", "pago_mes"))
    )
    w = Window.partitionBy("id_orgao", "ano").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("id_orgao", "ano", "mes", "pago_mes", F.sum("pago_mes").over(w).cast(MONEY_SUM).alias("pago_acumulado"))


def month_over_month_change(fact: DataFrame) -> DataFrame:
    """Paid per month against the same agency's previous calendar month."""
    monthly = (
        fact.where(F.col("ano").isNotNull() & valid_month(F.col("mes")))
        .groupBy("id_orgao", "ano", "mes")
        .agg(total("vl_pago_r", "pago_mes"))
        .withColumn("_t", month_index(F.col("ano"), F.col("mes")))
    )
    w = Window.partitionBy("id_orgao").orderBy("_t")
    prev = F.when(F.lag("_t").over(w) == F.col("_t") - 1, F.lag("pago_mes").over(w))
    return monthly.select("id_orgao", "ano", "mes", "pago_mes", prev.alias("pago_mes_anterior")).select(
        "*", (F.col("pago_mes") - F.col("pago_mes_anterior")).cast("decimal(29,2)").alias("diferenca")
    )


def semester_totals(fact: DataFrame) -> DataFrame:
    """Committed, verified, paid and rows per (ano, semestre)."""
    return fact.groupBy(F.col("ano"), semester(F.col("mes")).alias("semestre")).agg(
        total("vl_empenhado_r", "total_empenhado"),
        total("vl_liquidado_r", "total_liquidado"),
        total("vl_pago_r", "total_pago"),
        F.count(F.lit(1)).alias("linhas"),
    )


def top_units_per_agency(fact: DataFrame, year: int = 2025, k: int = 5) -> DataFrame:
    """The ``k`` managing units that paid most inside each agency in ``year``."""
    units = (
        fact.where((F.col("ano") == year) & F.col("id_orgao").isNotNull())
        .groupBy("id_orgao", "id_unidade_gestora")
        .agg(total("vl_pago_r", "total_pago"))
    )
    w = Window.partitionBy("id_orgao").orderBy(*rank_order("total_pago", "id_unidade_gestora"))
    return (
        units.withColumn("posicao", F.row_number().over(w))
        .where(F.col("posicao") <= k)
        .select("id_orgao", F.col("posicao").cast("int"), "id_unidade_gestora", "total_pago")
    )


def agency_share_of_year(fact: DataFrame) -> DataFrame:
    """Each agency's paid total, the year's total and its share."""
    yearly = fact.where(F.col("ano").isNotNull()).groupBy("ano", "id_orgao").agg(total("vl_pago_r", "total_pago"))
    # a window per year over the aggregated rows: one row per agency in it
    with_year = yearly.withColumn("total_ano", F.sum("total_pago").over(Window.partitionBy("ano")).cast(MONEY_SUM))
    return with_year.select(
        "ano", "id_orgao", "total_pago", "total_ano",
        _ratio(F.col("total_pago"), F.col("total_ano")).alias("participacao"),
    )


def monthly_pivot_by_agency(fact: DataFrame) -> DataFrame:
    """Paid per month as twelve columns m01..m12 plus the year's total.

    A conditional sum per month: one aggregation pass, no pivot-value scan.
    """
    rows = fact.where(F.col("ano").isNotNull() & valid_month(F.col("mes")))
    months = [total(F.when(F.col("mes") == m, F.col("vl_pago_r")), f"m{m:02d}") for m in range(1, 13)]
    return rows.groupBy("id_orgao", "ano").agg(*months, total("vl_pago_r", "total_ano"))


def spending_cube(fact: DataFrame) -> DataFrame:
    """Paid and rows over all eight grouping sets of (ano, id_orgao, id_gestao).

    ``nivel`` is the grouping id: 4 when ano is rolled up, plus 2 for
    id_orgao, plus 1 for id_gestao; the grand total has nivel 7. The cube copies
    each row eight times, so rows are summed by the full key first.
    """
    keys = ["ano", "id_orgao", "id_gestao"]
    sums = fact.groupBy(*keys).agg(F.sum("vl_pago_r").alias("vl_pago_r"), F.count(F.lit(1)).alias("n"))
    return sums.cube(*keys).agg(
        F.grouping_id().cast("int").alias("nivel"),
        total("vl_pago_r", "total_pago"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("linhas"),
    )


def carried_payables_balance(fact: DataFrame) -> DataFrame:
    """Carried payables registered, cancelled (signed), paid and the balance."""
    sums = fact.groupBy("ano", "id_orgao").agg(
        total("vl_restos_a_pagar_inscritos_r", "rp_inscritos"),
        total("vl_restos_a_pagar_cancelado_r", "rp_cancelado"),
        total("vl_restos_a_pagar_pagos_r", "rp_pagos"),
    )
    parts = [F.col("rp_inscritos"), F.col("rp_cancelado"), F.col("rp_pagos")]
    saldo = F.when(
        F.coalesce(*parts).isNotNull(),
        _zero_if_null(parts[0]) + _zero_if_null(parts[1]) - _zero_if_null(parts[2]),
    ).cast("decimal(30,2)")
    return sums.select("ano", "id_orgao", *parts, saldo.alias("saldo"))


def unpaid_verified_by_unit(fact: DataFrame) -> DataFrame:
    """Verified minus paid per (ano, id_unidade_gestora): the payment backlog."""
    sums = fact.groupBy("ano", "id_unidade_gestora").agg(
        total("vl_liquidado_r", "total_liquidado"),
        total("vl_pago_r", "total_pago"),
    )
    liq, pago = F.col("total_liquidado"), F.col("total_pago")
    a_pagar = F.when(F.coalesce(liq, pago).isNotNull(), _zero_if_null(liq) - _zero_if_null(pago)).cast("decimal(29,2)")
    return sums.select("ano", "id_unidade_gestora", liq, pago, a_pagar.alias("a_pagar"))


def posting_outliers(fact: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Postings paying more than mean + ``sigmas`` sample deviations of their
    (id_orgao, ano) group.

    Group statistics are one small aggregate, computed once and broadcast after
    a check of its size, so the rows are not shuffled and a hot agency is never
    gathered into one task (a window over the group would do exactly that).
    """
    rows = fact.where(F.col("id_orgao").isNotNull() & F.col("ano").isNotNull() & F.col("vl_pago_r").isNotNull())
    pago = F.col("vl_pago_r").cast("double")
    stats = rows.groupBy("id_orgao", "ano").agg(F.avg(pago).alias("media"), F.stddev_samp(pago).alias("desvio"))
    checkpoint_dir(fact.sparkSession)
    stats = bounded_broadcast(stats.where(F.col("desvio").isNotNull()).checkpoint())
    return (
        rows.join(stats, on=["id_orgao", "ano"])
        .where(pago > F.col("media") + F.lit(sigmas) * F.col("desvio"))
        .select(*FACT_COLUMNS, "media", "desvio")
    )


def paid_forecast_by_agency(fact: DataFrame, first_year: int = 2023, years: int = 3) -> DataFrame:
    """Straight-line trend of monthly paid totals and next month's forecast.

    Fits y = a + b t by least squares over t = 0 .. n-1 (n = 12 * years),
    months without rows counting as 0. Because the t grid is fixed, only
    sum(y) and sum(t * y) per agency are needed: one aggregation, no
    agency x month grid.
    """
    n = 12 * years
    t = month_index(F.col("ano"), F.col("mes")) - F.lit(first_year * 12)
    rows = fact.where(
        F.col("id_orgao").isNotNull()
        & F.col("ano").between(first_year, first_year + years - 1)
        & valid_month(F.col("mes"))
    )
    monthly = rows.groupBy("id_orgao", t.alias("t")).agg(F.sum("vl_pago_r").alias("y"))
    monthly = monthly.withColumn("y", F.coalesce(F.col("y"), F.lit(0)))
    sums = monthly.groupBy("id_orgao").agg(
        F.sum("y").cast("double").alias("sy"),
        F.sum(F.col("y") * F.col("t")).cast("double").alias("sty"),
    )
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    slope = (F.lit(float(n)) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    intercept = (F.col("sy") - slope * F.lit(st)) / F.lit(float(n))
    return sums.select(
        "id_orgao",
        intercept.alias("intercepto"),
        slope.alias("inclinacao"),
        (intercept + F.lit(float(n)) * slope).alias("previsao"),
    )


def fact_month_freshness(fact: DataFrame) -> DataFrame:
    """Per fact month: rows, distinct load times, the last load and the paid
    total, to see which months were restated and when."""
    return fact.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("dt_carga").alias("cargas"),
        F.max("dt_carga").alias("ultima_carga"),
        total("vl_pago_r", "total_pago"),
    )

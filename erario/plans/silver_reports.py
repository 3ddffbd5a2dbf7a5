"""Reports on columns that stay in silver (function, programme, action,
economic category, subordinate agency) or on raw bronze texts.

Silver here is the lazy cleaning projection over bronze, so each report
reads only the bronze columns it needs and aggregates with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.codes import code_text
from erario.functions.money import parse_brl
from erario.functions.periods import period_year, valid_month
from erario.plans.reports import total


def spending_by_function(silver: DataFrame) -> DataFrame:
    """Committed, verified, paid and rows per (ano, cd_funcao)."""
    return silver.groupBy("ano", "cd_funcao").agg(
        total("vl_empenhado_r", "total_empenhado"),
        total("vl_liquidado_r", "total_liquidado"),
        total("vl_pago_r", "total_pago"),
        F.count(F.lit(1)).alias("linhas"),
    )


def spending_by_program_action(bronze: DataFrame) -> DataFrame:
    """Committed, paid and rows per (programme, action) code texts.

    Codes stay text (trimmed, empty as NULL) so action codes with letters,
    which the integer silver codes lose, keep their own groups.
    """
    return bronze.groupBy(
        code_text(F.col("codigo_programa_orcamentario")).alias("codigo_programa"),
        code_text(F.col("codigo_acao")).alias("codigo_acao"),
    ).agg(
        total(parse_brl(F.col("valor_empenhado_r")), "total_empenhado"),
        total(parse_brl(F.col("valor_pago_r")), "total_pago"),
        F.count(F.lit(1)).alias("linhas"),
    )


def spending_by_subordinate_agency(silver: DataFrame) -> DataFrame:
    """Committed, verified, paid and rows per year, agency and subordinate
    agency: the level below the agency, which the gold fact leaves out."""
    return silver.groupBy("ano", "cd_orgao_superior", "cd_orgao_subordinado").agg(
        total("vl_empenhado_r", "total_empenhado"),
        total("vl_liquidado_r", "total_liquidado"),
        total("vl_pago_r", "total_pago"),
        F.count(F.lit(1)).alias("linhas"),
    )


def economic_category_split(silver: DataFrame) -> DataFrame:
    """Paid per (ano, agency) split into current (3) and capital (4) spending."""
    cat = F.col("cd_categoria_economica")
    return (
        silver.where(cat.isin(3, 4))
        .groupBy("ano", "cd_orgao_superior")
        .agg(
            total(F.when(cat == 3, F.col("vl_pago_r")), "pago_corrente"),
            total(F.when(cat == 4, F.col("vl_pago_r")), "pago_capital"),
        )
    )


def agency_hierarchy_rollup(silver: DataFrame, year: int = 2025) -> DataFrame:
    """Paid and rows down agency -> subordinate agency -> managing unit, with
    subtotals (nivel 2, 1) and the grand total (nivel 0)."""
    keys = ["cd_orgao_superior", "cd_orgao_subordinado", "cd_unidade_gestora"]
    rolled = (
        silver.where(F.col("ano") == year)
        .groupBy(*keys).agg(F.sum("vl_pago_r").alias("vl_pago_r"), F.count(F.lit(1)).alias("n"))
        .rollup(*keys)  # copies each row per level, so units are summed first
        .agg(F.grouping_id().alias("_g"), total("vl_pago_r", "total_pago"), F.coalesce(F.sum("n"), F.lit(0)).alias("linhas"))
    )
    # rollup grouping ids: 0 all kept, 1 unit rolled, 3 two rolled, 7 all rolled
    nivel = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1).otherwise(0)
    return rolled.select(nivel.cast("int").alias("nivel"), *keys, "total_pago", "linhas")


def top_actions_in_year(bronze: DataFrame, year: int = 2025, k: int = 20) -> DataFrame:
    """The ``k`` action codes with the largest paid totals in ``year``."""
    code = code_text(F.col("codigo_acao"))
    totals = (
        bronze.where((period_year(F.col("ano_e_mes_do_lancamento")) == year) & code.isNotNull())
        .groupBy(code.alias("codigo_acao"))
        .agg(total(parse_brl(F.col("valor_pago_r")), "total_pago"))
    )
    order = [F.col("total_pago").isNull().asc(), F.col("total_pago").desc(), F.col("codigo_acao").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"), "codigo_acao", "total_pago")


def distinct_counts_by_agency(silver: DataFrame) -> DataFrame:
    """Distinct managing units, budget units and programmes per agency."""
    return silver.groupBy("cd_orgao_superior").agg(
        F.count_distinct("cd_unidade_gestora").alias("unidades_gestoras"),
        F.count_distinct("cd_unidade_orcamentaria").alias("unidades_orcamentarias"),
        F.count_distinct("cd_programa_orcamentario").alias("programas"),
        F.count(F.lit(1)).alias("linhas"),
    )


def unit_activity_span(silver: DataFrame) -> DataFrame:
    """First and last period (ano*100+mes), active months and rows per unit."""
    period = (F.col("ano").cast("bigint") * 100 + F.col("mes")).try_cast("int")  # NULL for a malformed year
    return (
        silver.where(F.col("cd_unidade_gestora").isNotNull() & F.col("ano").isNotNull() & valid_month(F.col("mes")))
        .groupBy("cd_unidade_gestora")
        .agg(
            F.min(period).alias("primeiro_periodo"),
            F.max(period).alias("ultimo_periodo"),
            F.count_distinct(period).alias("meses_ativos"),
            F.count(F.lit(1)).alias("linhas"),
        )
    )


def annulments_by_agency(silver: DataFrame) -> DataFrame:
    """Negative commitments per (ano, agency): how many and how much."""
    return (
        silver.where(F.col("vl_empenhado_r") < 0)
        .groupBy("ano", "cd_orgao_superior")
        .agg(F.count(F.lit(1)).alias("linhas"), total("vl_empenhado_r", "total_anulado"))
    )

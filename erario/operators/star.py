"""Silver -> gold star schema: four code dimensions, the time dimension, the fact."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.periods import reference_date, semester
from erario.operators.joins import bounded_broadcast, one_name_per_id
from erario.schema import DIMENSION_BY_TABLE, DIMENSIONS, FACT_COLUMNS, Dimension

log = logging.getLogger(__name__)


def code_dimension(silver: DataFrame, dim: Dimension | str) -> DataFrame | None:
    """Distinct (code, name) pairs of silver as (id, name), or None when skipped.

    NULL codes and names are kept as values; an id appears once per distinct
    name. The distinct is a hash aggregate with map-side combine, so only
    distinct pairs per task cross the network.
    """
    if isinstance(dim, str):
        dim = DIMENSION_BY_TABLE[dim]
    missing = [c for c in (dim.code, dim.name) if c not in silver.columns]
    if missing:
        log.warning("Skipping %s: silver lacks %s", dim.table, missing)
        return None
    return silver.select(F.col(dim.code).alias(dim.key), F.col(dim.name).alias(dim.label)).distinct()


def dimension_keys(silver: DataFrame) -> DataFrame:
    """Every distinct key of all five dimensions, from one pass over silver.

    Rows are (dimensao, codigo, nome, mes): a code/name pair of a code
    dimension (tagged by its table), or an (ano, mes) pair of the time
    dimension (tag ``dim_tempo``, ano in ``codigo``). The map-side distinct
    leaves only a few rows per task, and the result is as small as the
    dimensions, so the five tables are then cut from it without scanning
    silver again. Code dimensions whose columns are missing are left out.
    """
    parts = []
    for d in DIMENSIONS:
        if d.code in silver.columns and d.name in silver.columns:
            parts.append(f"'{d.table}', CAST(`{d.code}` AS INT), CAST(`{d.name}` AS STRING), CAST(NULL AS INT)")
    parts.append("'dim_tempo', CAST(ano AS INT), CAST(NULL AS STRING), CAST(mes AS INT)")
    stack = f"stack({len(parts)}, {', '.join(parts)}) AS (dimensao, codigo, nome, mes)"
    return silver.selectExpr(stack).distinct()


def split_dimension(keys: DataFrame, table: str) -> DataFrame:
    """One dimension out of :func:`dimension_keys`."""
    rows = keys.where(F.col("dimensao") == table)
    if table == "dim_tempo":
        return time_dimension(rows.select(F.col("codigo").alias("ano"), "mes"))
    d = DIMENSION_BY_TABLE[table]
    return rows.select(F.col("codigo").alias(d.key), F.col("nome").alias(d.label))


def time_dimension(silver: DataFrame, month_start: bool = False) -> DataFrame:
    """Distinct (ano, mes) with data_ref and semestre.

    ``data_ref`` is 1 January of ano, whatever the month, as the published
    model defines it; ``month_start`` makes it the first day of the month.
    """
    ref = reference_date(F.col("ano"), F.col("mes") if month_start else None)
    return (
        silver.select("ano", "mes")
        .distinct()
        .select("ano", "mes", ref.alias("data_ref"), semester(F.col("mes")).alias("semestre"))
    )


def fact_rows(silver: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame | None:
    """One fact row per silver row: ano, mes, the present ids, every vl_, dt_carga.

    No filter, aggregation or de-duplication: equal rows can be real
    postings. None when silver has no vl_ column.
    """
    measures = [c for c in silver.columns if c.startswith("vl_")]
    if not measures:
        log.error("No vl_ column in silver: fact skipped")
        return None
    cols = [F.col("ano"), F.col("mes")]
    cols += [F.col(d.code).alias(d.key) for d in DIMENSIONS if d.code in silver.columns]
    cols += [F.col(m) for m in measures]
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    cols.append(stamp.alias("dt_carga"))
    return silver.select(*cols)


def star_join(fact: DataFrame, dims: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """The fact with each dimension's name, data_ref and semestre.

    Each dimension is first reduced to one name per id, so a renamed code
    never multiplies fact rows; the reduced dimensions are broadcast after a
    row-count check, so the fact is never shuffled. With ``how='inner'`` a
    row needs all four ids and both ano and mes non-NULL and known; with
    ``how='left'`` no spending is dropped.
    """
    out = fact
    if how == "inner":
        out = out.where(F.col("ano").isNotNull() & F.col("mes").isNotNull())
    for d in DIMENSIONS:
        if d.table not in dims:
            continue
        names = bounded_broadcast(one_name_per_id(dims[d.table], d.key, d.label))
        out = out.join(names, on=d.key, how=how)
    cols = list(FACT_COLUMNS) + [d.label for d in DIMENSIONS if d.table in dims]
    return out.select(
        *cols,
        reference_date(F.col("ano")).alias("data_ref"),
        semester(F.col("mes")).alias("semestre"),
    )


def dim_orgao(silver: DataFrame) -> DataFrame | None:
    """Agency dimension: distinct (cd_orgao_superior, nm_orgao_superior)."""
    return code_dimension(silver, "dim_orgao")


def dim_gestao(silver: DataFrame) -> DataFrame | None:
    """Management entity dimension: distinct (cd_gestao, nm_gestao)."""
    return code_dimension(silver, "dim_gestao")


def dim_unidade_gestora(silver: DataFrame) -> DataFrame | None:
    """Managing unit dimension: distinct (cd_unidade_gestora, nm_unidade_gestora)."""
    return code_dimension(silver, "dim_unidade_gestora")


def dim_unidade_orcamentaria(silver: DataFrame) -> DataFrame | None:
    """Budget unit dimension: distinct (cd_unidade_orcamentaria, nm_unidade_orcamentaria)."""
    return code_dimension(silver, "dim_unidade_orcamentaria")


def dim_tempo(silver: DataFrame) -> DataFrame:
    """Time dimension: distinct (ano, mes) with data_ref and semestre."""
    return time_dimension(silver)


def ft_despesas(silver: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame | None:
    """The fact rows of silver (see :func:`fact_rows`)."""
    return fact_rows(silver, loaded_at)

"""Cheap estimates over the fact: mergeable sketches, aggregated map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.schema import FACT_COLUMNS

# Relative standard error of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_units_by_agency(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct managing units per agency, with the exact row count."""
    return fact.groupBy("id_orgao").agg(
        F.approx_count_distinct("id_unidade_gestora", rsd).alias("unidades_aprox"),
        F.count(F.lit(1)).alias("linhas"),
    )


def approx_paid_quantiles_by_agency(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of paid amounts per agency."""
    q = F.percentile_approx(F.col("vl_pago_r").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("vl_pago_r").isNotNull())
        .groupBy("id_orgao")
        .agg(F.count(F.lit(1)).alias("linhas"), q.alias("_q"))
        .select(
            "id_orgao", "linhas",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_units_by_rows(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Managing units holding more than ``share`` of the rows with a unit.

    Counts come from a map-side combined group-by (one partial count per unit
    and task crosses the network), so they are exact; the total is a scalar
    subquery. Exact counts are within any error bound a sketch would give.
    """
    rows = fact.where(F.col("id_unidade_gestora").isNotNull())
    counts = rows.groupBy("id_unidade_gestora").agg(F.count(F.lit(1)).alias("linhas_aprox"))
    n = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("linhas_aprox") > F.lit(share) * n)


def audit_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample: every row, repeated ones separately, kept with
    probability ``fraction``. ``fact`` is a table read from files. A row is
    drawn by the seed, its file and its place there, so the same seed and input
    give the same rows however the files are split into tasks."""
    steps = 1_000_000_007
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(steps))
    return fact.where(drawn < F.lit(int(fraction * steps))).select(*FACT_COLUMNS)

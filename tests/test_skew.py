"""One agency holding a third of all rows: results stay exact, partial
aggregation runs before every shuffle, and no raw-row window appears."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd

from erario.plans import reports, silver_reports
from erario.schema import FACT_COLUMNS


def _skewed_fact(spark, n: int = 30000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        agency = 1 if i % 3 == 0 else rnd.randint(2, 40)
        pago = Decimal(rnd.randint(-5000, 500000)) / 100
        if i % 997 == 0:
            pago = Decimal("99999999.99")  # a few huge postings
        rows.append((2024 + i % 2, 1 + i % 12, agency, 1, rnd.randint(1, 300), 1,
                     None, None, pago, None, None, None, dt.datetime(2025, 1, 1)))
    schema = ", ".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["int"] * 6 + ["decimal(18,2)"] * 6 + ["timestamp"]))
    return spark.createDataFrame(rows, schema).repartition(16), pd.DataFrame(rows, columns=list(FACT_COLUMNS))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_agency_reports_are_exact(spark):
    fact, pdf = _skewed_fact(spark)
    got = {(r.ano, r.mes, r.id_orgao): (r.total_pago, r.linhas) for r in reports.monthly_totals_by_agency(fact).collect()}
    want = pdf.groupby(["ano", "mes", "id_orgao"]).agg(t=("vl_pago_r", "sum"), n=("vl_pago_r", "size"))
    assert got == {k: (Decimal(v.t), v.n) for k, v in want.iterrows()}

    outliers = reports.posting_outliers(fact)
    pdf["p"] = pdf["vl_pago_r"].astype(float)
    stats = pdf.groupby(["id_orgao", "ano"])["p"].agg(["mean", "std"]).reset_index()
    joined = pdf.merge(stats, on=["id_orgao", "ano"])
    expected = joined[joined["p"] > joined["mean"] + 3 * joined["std"]]
    assert outliers.count() == len(expected)
    assert "Window" not in _plan(outliers)


def test_aggregations_combine_before_the_shuffle(spark):
    fact, _ = _skewed_fact(spark, 3000)
    for df in (reports.monthly_totals_by_agency(fact), reports.spending_cube(fact),
               silver_reports.distinct_counts_by_agency(
                   fact.withColumnRenamed("id_orgao", "cd_orgao_superior")
                   .withColumnRenamed("id_unidade_gestora", "cd_unidade_gestora")
                   .withColumnRenamed("id_unidade_orcamentaria", "cd_unidade_orcamentaria")
                   .withColumnRenamed("id_gestao", "cd_programa_orcamentario"))):
        p = _plan(df)
        assert "partial_" in p
        assert "Window" not in p

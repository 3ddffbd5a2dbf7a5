"""Physical plans: filters and columns reach the scan, dimensions are
broadcast, fact months are pruned, and hot paths stay in the JVM."""

from __future__ import annotations

import os
import uuid

from erario import run
from erario.operators.star import fact_rows
from erario.plans import jobs, questions
from erario.sources import tables
from erario.sources.lake import Lake


def plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_year_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(run.total_paid_in_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(ano), EqualTo(ano,2025)]" in p
    assert "ReadSchema: struct<ano:int,vl_pago_r:decimal(18,2)>" in p


def test_month_expenses_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(run.month_expenses(spark, sf001))


def test_star_join_broadcasts_every_dimension(spark, sf001):
    p = plan(run.star_join(spark, sf001))
    assert p.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in p


def test_silver_reports_read_only_needed_columns_without_python(spark, sf001):
    p = plan(run.spending_by_function(spark, sf001))
    schema = p[p.index("ReadSchema: struct<") :].split(">")[0]
    assert "codigo_funcao" in schema and "valor_pago_r" in schema
    assert "nome_funcao" not in schema and "codigo_acao" not in schema
    for report in (run.spending_by_function, run.economic_category_split, run.column_quality_profile,
                   run.parse_brl_amounts, run.code_name_conflicts):
        p = plan(report(spark, sf001))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_outliers_never_window_over_raw_rows(spark, sf001):
    p = plan(run.posting_outliers(spark, sf001))
    assert "Window" not in p


def test_fact_months_are_pruned_in_the_lake(spark, sf0001, scratch):
    lake = Lake(os.path.join(scratch, "plans", uuid.uuid4().hex[:8]))
    silver = run.silver_all_days(spark, sf0001)
    fact = jobs.write_fact_months(spark, fact_rows(silver), lake)
    p = plan(questions.total_paid_in_year(fact, 2025))
    assert "PartitionFilters: [isnotnull(ano" in p and "(ano" in p
    full = tables.bronze(spark, sf0001).count()
    assert fact.count() == full

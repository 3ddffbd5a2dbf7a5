"""Write semantics of the jobs: snapshots, month overwrites, missing days, reruns."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.plans import jobs
from erario.schema import FACT_COLUMNS
from erario.sources import lake as lk
from erario.sources import tables
from erario.sources.lake import Lake
from tests.conftest import as_multiset


@pytest.fixture()
def lake(scratch) -> Lake:
    return Lake(os.path.join(scratch, "jobs", uuid.uuid4().hex[:8]))


def test_snapshot_schema_grows_and_old_columns_stay_null(spark, lake):
    path = lake.silver
    lk.snapshot_overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    lk.snapshot_overwrite(spark.createDataFrame([(2, "y"), (3, "z")], "a int, c string"), path)
    out = lk.read_table(spark, path)
    assert out.columns == ["a", "b", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [(2, None, "y"), (3, None, "z")]


def test_snapshot_type_conflict_fails_and_keeps_table(spark, lake):
    path = lake.silver
    lk.snapshot_overwrite(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(TypeError, match="a: int -> string"):
        lk.snapshot_overwrite(spark.createDataFrame([("1",)], "a string"), path)
    assert [tuple(r) for r in lk.read_table(spark, path).collect()] == [(1,)]


def test_stopped_overwrite_leaves_all_old_rows(spark, lake):
    path = lake.silver
    lk.snapshot_overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    lk.publish(spark, "stopped_db", "silver", path)
    stop = F.udf(lambda a: 1 // (a - 900), "int")  # some files are complete when the write fails
    try:
        with pytest.raises(Exception, match="ZeroDivisionError"):
            lk.snapshot_overwrite(spark.range(1000).repartition(4).select(stop(F.col("id").cast("int")).alias("a")), path)
        assert [tuple(r) for r in lk.read_table(spark, path).collect()] == [(1, "x")]
        assert [tuple(r) for r in spark.table("stopped_db.silver").collect()] == [(1, "x")]
        lk.snapshot_overwrite(spark.createDataFrame([(3,)], "a int"), path)
        lk.publish(spark, "stopped_db", "silver", path)
        assert [tuple(r) for r in lk.read_table(spark, path).collect()] == [(3, None)]
        assert [tuple(r) for r in spark.table("stopped_db.silver").collect()] == [(3, None)]
    finally:
        spark.sql("DROP DATABASE IF EXISTS stopped_db CASCADE")


def _fact_row(ano, mes, pago, stamp=dt.datetime(2025, 1, 1)):
    return (ano, mes, 1, 2, 3, 4, None, None, Decimal(pago), None, None, None, stamp)


def test_month_overwrite_keeps_other_months(spark, lake):
    schema = ", ".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["int"] * 6 + ["decimal(18,2)"] * 6 + ["timestamp"]))
    first = spark.createDataFrame([_fact_row(2025, 1, "1.00"), _fact_row(2025, 2, "2.00"), _fact_row(None, None, "9.00")], schema)
    jobs.write_fact_months(spark, first, lake)
    second = spark.createDataFrame([_fact_row(2025, 2, "5.00"), _fact_row(2025, 2, "5.00")], schema)
    out = jobs.write_fact_months(spark, second, lake)
    got = sorted(((r.ano, r.mes, r.vl_pago_r) for r in out.collect()), key=repr)
    assert got == sorted(
        [(2025, 1, Decimal("1.00")), (2025, 2, Decimal("5.00")), (2025, 2, Decimal("5.00")), (None, None, Decimal("9.00"))],
        key=repr,
    )
    assert out.columns == list(FACT_COLUMNS)
    # the published table sees the same rows
    assert spark.table("gold_db.ft_despesas").count() == 4


def test_missing_bronze_day_writes_nothing(spark, sf0001, lake):
    bronze = tables.bronze(spark, sf0001)
    assert jobs.bronze_to_silver(spark, bronze, lake, run_date="1999-01-01") is None
    assert lk.existing_schema(spark, lake.silver) is None


def test_bronze_to_silver_reads_one_day(spark, sf0001, lake):
    bronze = tables.bronze(spark, sf0001)
    day = bronze.select("year", "month", "day").orderBy("year", "month", "day").first()
    run_date = dt.date(int(day.year), int(day.month), int(day.day))
    silver = jobs.bronze_to_silver(spark, bronze, lake, run_date=run_date)
    expected = bronze.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
    assert silver.count() == expected.count()
    assert silver.select("dt_processamento").distinct().count() == 1
    assert spark.table("silver_db.tb_stg_governo_gastos").count() == expected.count()
    plan = expected.drop("year", "month", "day")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(year" in plan


def test_silver_to_gold_skips_incomplete_dimensions(spark, lake, caplog):
    silver = spark.createDataFrame(
        [(2025, 3, 1, "A", 7, Decimal("1.50"))],
        "ano int, mes int, cd_orgao_superior int, nm_orgao_superior string, cd_gestao int, vl_pago_r decimal(18,2)",
    )
    out = jobs.silver_to_gold(spark, silver, lake)
    assert set(out) == {"dim_orgao", "dim_tempo", "ft_despesas"}
    assert "Skipping dim_gestao" in caplog.text
    assert out["ft_despesas"].columns == ["ano", "mes", "id_orgao", "id_gestao", "vl_pago_r", "dt_carga"]
    no_measures = silver.drop("vl_pago_r")
    out2 = jobs.silver_to_gold(spark, no_measures, Lake(lake.root + "-2"))
    assert "ft_despesas" not in out2


def test_dimension_keeps_each_name_of_a_code(spark, lake):
    silver = spark.createDataFrame(
        [(1, "Saúde"), (1, "SAÚDE"), (1, "Saúde"), (None, "X"), (2, None)], "cd_orgao_superior int, nm_orgao_superior string"
    )
    from erario.operators.star import code_dimension

    dim = code_dimension(silver, "dim_orgao")
    assert as_multiset(dim.collect()) == as_multiset([(1, "Saúde"), (1, "SAÚDE"), (None, "X"), (2, None)])


def test_daily_refresh_replaces_only_the_days_months(spark, sf0001, lake):
    bronze = tables.bronze(spark, sf0001)
    existing = tables.gold_fact(spark, sf0001)
    out = jobs.daily_batch_refresh(spark, bronze, lake, existing_fact=existing)
    day = bronze.select(F.max(F.struct("year", "month", "day")).alias("d")).first()["d"]
    from erario.functions.periods import period_month, period_year

    day_rows = bronze.where((F.col("year") == day[0]) & (F.col("month") == day[1]) & (F.col("day") == day[2]))
    months = day_rows.select(
        period_year(F.col("ano_e_mes_do_lancamento")).alias("ano"), period_month(F.col("ano_e_mes_do_lancamento")).alias("mes")
    ).distinct()
    kept = existing.join(months, (existing.ano.eqNullSafe(months.ano)) & (existing.mes.eqNullSafe(months.mes)), "left_anti")
    assert out.count() == kept.count() + day_rows.count()
    no_stamp = [c for c in FACT_COLUMNS if c != "dt_carga"]
    from erario.operators.cleaning import to_silver
    from erario.operators.star import fact_rows

    day_fact = fact_rows(to_silver(day_rows.drop("year", "month", "day")))
    expected = kept.select(*no_stamp).collect() + day_fact.select(*no_stamp).collect()
    first = as_multiset(out.select(*no_stamp).collect())
    assert first == as_multiset(expected)
    # rerun: same rows, load time aside
    again = jobs.daily_batch_refresh(spark, bronze, lake, existing_fact=existing)
    assert as_multiset(again.select(*no_stamp).collect()) == first


def test_daily_refresh_after_a_stop_matches_a_clean_run(spark, sf0001, scratch):
    bronze = tables.bronze(spark, sf0001)
    existing = tables.gold_fact(spark, sf0001)
    no_stamp = [c for c in FACT_COLUMNS if c != "dt_carga"]
    clean = jobs.daily_batch_refresh(spark, bronze, Lake(os.path.join(scratch, "jobs", uuid.uuid4().hex[:8])),
                                     existing_fact=existing)
    expected = as_multiset(clean.select(*no_stamp).collect())
    # a run that stopped after seeding the fact and writing silver and the dimensions
    lake = Lake(os.path.join(scratch, "jobs", uuid.uuid4().hex[:8]))
    jobs.bootstrap_fact(spark, existing, lake)
    silver = jobs.bronze_to_silver(spark, bronze, lake)
    jobs.write_dimensions(spark, silver, lake)
    resumed = jobs.daily_batch_refresh(spark, bronze, lake, existing_fact=existing)
    assert as_multiset(resumed.select(*no_stamp).collect()) == expected


def test_daily_refresh_without_the_day_writes_nothing(spark, sf0001, lake):
    bronze = tables.bronze(spark, sf0001)
    existing = tables.gold_fact(spark, sf0001)
    out = jobs.daily_batch_refresh(spark, bronze, lake, run_date="1999-01-01", existing_fact=existing)
    assert out.count() == existing.count()
    assert not os.path.exists(lake.root)


def test_daily_refresh_with_nothing_gives_an_empty_fact(spark, sf0001, lake):
    out = jobs.daily_batch_refresh(spark, tables.bronze(spark, sf0001), lake, run_date="1999-01-01")
    assert out.columns == list(FACT_COLUMNS) and out.count() == 0

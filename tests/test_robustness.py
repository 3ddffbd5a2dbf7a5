"""Inputs that once broke a job: odd paths, numeric amounts, malformed periods, other file splits."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from erario.operators.cleaning import load_audit_columns, typed_projection
from erario.plans import approx, quality
from erario.plans.answers import error_answer, query_answer
from erario.sources.bronze import bronze_schema, read_landed_day
from erario.sources.csv_files import csv_folder_lines
from erario.sources.lake import partition_overwrite, publish
from erario.sources.tables import gold_fact
from tests.conftest import as_multiset


def test_csv_paths_with_spaces_accents_and_plus(spark, scratch):
    folder = os.path.join(tempfile.mkdtemp(dir=scratch), "Gastos 2025", "entrada")
    os.makedirs(folder)
    with open(os.path.join(folder, "março 1+2.csv"), "wb") as f:
        f.write(b"a;b\n1;2\n")
    assert {r["caminho"] for r in csv_folder_lines(spark, folder).collect()} == {"entrada/março 1+2.csv"}
    stamped = load_audit_columns(spark.read.text(folder), dt.datetime(2025, 1, 1))
    assert {r["source_file_name"] for r in stamped.collect()} == {"março 1+2.csv"}


def test_numeric_amounts_are_cast(spark):
    df = spark.createDataFrame([(1500.5, "1.500,50")], "valor_pago_r double, valor_liquidado_r string")
    assert tuple(typed_projection(df).first()) == (Decimal("1500.50"), Decimal("1500.50"))


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def sample(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            return as_multiset(approx.audit_sample(gold_fact(spark, sf001)).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sample("128m") == sample("64k") != []


def test_malformed_year_leaves_other_rows(spark):
    rows = [("a", dt.datetime(2025, 6, 1), "2025", "06", "01", "2025/01"), ("a", dt.datetime(2025, 6, 1), "2025", "06", "01", "202501012/01")]
    names = ["source_file_name", "load_timestamp", "year", "month", "day", "ano_e_mes_do_lancamento"]
    assert [r["atraso_meses"] for r in quality.late_rows(spark.createDataFrame(rows, names)).collect()] == [5]


def test_large_doubles_and_whole_error_messages(spark):
    assert query_answer(spark.createDataFrame([(12345678.5,)], "x double")).first()[0].endswith("R$ 12.345.678,50")
    assert error_answer(spark, ValueError("first\nsecond")).first()[0].endswith("first\nsecond")


def test_partition_with_another_type_is_refused(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "fact")
    month = spark.range(3).select(F.col("id").cast("int").alias("x"), F.lit(1).alias("mes"))
    partition_overwrite(month, path, ["mes"])
    with pytest.raises(TypeError):
        partition_overwrite(month.select(F.col("x").cast("string").alias("x"), F.lit(2).alias("mes")), path, ["mes"])
    assert spark.read.parquet(path).count() == 3


def test_published_table_has_the_columns_of_later_months(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    path = os.path.join(root, "fact")
    partition_overwrite(spark.sql("select 1 as x, 1 as mes"), path, ["mes"])
    partition_overwrite(spark.sql("select 2 as x, 'new' as y, 2 as mes"), path, ["mes"])
    try:
        for home in ("first", "second"):
            name = publish(spark, "moved_db", "fact", path, os.path.join(root, home), partitioned=True)
            assert spark.catalog.getDatabase("moved_db").locationUri.endswith(home)
        assert as_multiset(spark.table(name).select("x", "y", "mes").collect()) == as_multiset([(1, None, 1), (2, "new", 2)])
    finally:
        spark.sql("DROP DATABASE IF EXISTS moved_db CASCADE")


def test_only_a_missing_bronze_day_is_nothing_to_do(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    os.makedirs(os.path.join(root, "year=2025", "month=03", "day=07"))
    assert read_landed_day(spark, root, "2025-03-08") is None
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        read_landed_day(spark, root, "2025-03-07")
    assert read_landed_day(spark, root, "2025-03-07", bronze_schema(["x", "year"])).count() == 0


def test_instants_of_a_repeated_hour_are_distinct(spark):
    silver = spark.sql("select timestamp_seconds(s) as t from values (1762061400), (1762065000) as v(s)")  # 1:30 twice in New York
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert quality.column_quality_profile(silver).first()["distintos"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

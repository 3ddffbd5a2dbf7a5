"""CSV folder -> staging -> bronze -> silver, on files written by the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from erario.plans import jobs
from erario.plans.ingestion import append_parquet, csv_to_staging, staging_to_bronze
from erario.sources import lake as lk
from erario.sources import tables
from erario.sources.bronze import bronze_schema, read_landed, read_landed_day
from erario.sources.csv_files import csv_folder_lines
from erario.sources.csv_lines import file_report, staging_rows
from erario.sources.lake import Lake

HEADER = "Ano e mês do lançamento;Código Órgão Superior;Nome Órgão Superior;Valor Pago (R$)"


def _write(path: str, text: str, encoding: str = "latin-1") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode(encoding))


def test_csv_folder_to_silver(spark, scratch):
    root = os.path.join(scratch, "ingest", uuid.uuid4().hex[:8])
    entrada = os.path.join(root, "entrada")
    # made-up expenditure files for the test
    _write(f"{entrada}/202501_a.csv", f"{HEADER}\r\n2025/01;26000;Saúde;R$ 1.234,56\r\n2025/01;26000;Saúde;10,00\r\n")
    _write(f"{entrada}/202501_b.CSV", f"Código Órgão Superior;{HEADER.split(';')[0]}\n26000;2025/02\n")
    _write(f"{entrada}/202501_c.csv", f"{HEADER}\n2025/01;1;x;2;3\n")
    _write(f"{entrada}/notas.txt", f"{HEADER}\n")
    _write(f"{entrada}/antigos/202401_d.csv", f"{HEADER}\n2024/01;1;x;1,00\n")
    _write(f"{entrada}/202501_e.csv", f"{HEADER}\n", encoding="utf-8")

    lines = csv_folder_lines(spark, entrada)
    assert lines.where(F.col("caminho") == "entrada/202501_a.csv").count() == 3
    staging = os.path.join(root, "staging")
    report = {r["caminho"]: (r["status"], r["linhas"]) for r in csv_to_staging(lines, append_parquet(staging)).collect()}
    assert report == {
        "entrada/202501_a.csv": ("loaded", 2),
        "entrada/202501_b.CSV": ("loaded", 1),
        "entrada/202501_c.csv": ("rejected", 0),
        "entrada/notas.txt": ("ignored", 0),
        "entrada/antigos/202401_d.csv": ("ignored", 0),
        "entrada/202501_e.csv": ("rejected", 0),
    }
    staged = spark.read.parquet(staging)
    assert staged.count() == 3

    bronze_root = os.path.join(root, "bronze")
    day = staging_to_bronze(staged, bronze_root, run_date="2025-03-07")
    assert day == ("2025", "03", "07")
    staging_to_bronze(staged, bronze_root, run_date="2025-03-07")  # a second extract appends
    schema = bronze_schema(staged.columns + ["year", "month", "day"])
    bronze = read_landed(spark, bronze_root, schema)
    assert bronze.count() == 6
    assert read_landed_day(spark, bronze_root, "2025-03-08", schema) is None

    lake = Lake(os.path.join(root, "lake"))
    silver = jobs.bronze_to_silver(spark, bronze, lake, run_date=dt.date(2025, 3, 7))
    assert silver.count() == 6
    paid = sorted(r["vl_pago_r"] for r in silver.collect() if r["vl_pago_r"] is not None)
    assert paid == [Decimal("10.00"), Decimal("10.00"), Decimal("1234.56"), Decimal("1234.56")]
    assert {r["ano"] for r in silver.collect()} == {2025}
    assert lk.existing_schema(spark, lake.silver) is not None


def test_csv_folder_scan_any_folder_name(spark, scratch):
    from erario.sources.csv_files import csv_skip_bad_files

    area = os.path.join(scratch, "ingest", uuid.uuid4().hex[:8], "despesas")
    # made-up expenditure files for the test
    _write(f"{area}/a.csv", f"{HEADER}\n2025/01;1;x;1,00\n")
    _write(f"{area}/b.csv", f"{HEADER}\n2025/01;1;x\n")
    rows, report = csv_skip_bad_files(spark, area)
    assert {r["caminho"]: r["status"] for r in report.collect()} == {"despesas/a.csv": "loaded", "despesas/b.csv": "rejected"}
    assert rows.count() == 1


def test_staging_to_bronze_lands_the_loaded_files(spark, sf001):
    from erario import run

    landed = run.staging_to_bronze(spark, sf001, run_date="2026-01-15")
    loaded = run.csv_file_report(spark, sf001).where(F.col("status") == "loaded").agg(F.sum("linhas")).first()[0]
    assert landed.count() == loaded
    assert landed.select("year", "month", "day").distinct().collect() == [("2026", "01", "15")]


def test_folder_lines_keep_bytes_and_numbers_across_splits(spark, scratch):
    root = os.path.join(scratch, "ingest", uuid.uuid4().hex[:8], "entrada")
    # made-up file of many lines, with Latin-1 bytes, a carriage return and an empty line
    lines = [HEADER.encode("latin-1") + b"\r"] + [f"2025/01;{i};Sa\xfade;{i},00".encode("latin-1") for i in range(20000)]
    lines[5] = b""
    os.makedirs(root)
    with open(f"{root}/grande.csv", "wb") as f:
        f.write(b"\n".join(lines) + b"\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")  # several splits per file
    try:
        got = csv_folder_lines(spark, root).orderBy("linha").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r["linha"] for r in got] == list(range(1, len(lines) + 1))
    assert [bytes(r["conteudo"]) for r in got] == lines
    assert {r["caminho"] for r in got} == {"entrada/grande.csv"}


def test_unreadable_amounts_reject_their_file(spark, scratch):
    root = os.path.join(scratch, "ingest", uuid.uuid4().hex[:8])
    # made-up expenditure files for the test
    _write(f"{root}/entrada/a.csv", "Valor Empenhado (R$);Código Órgão Superior\n1.500,50;1\n;2\n")
    _write(f"{root}/entrada/b.csv", "Código Órgão Superior;Valor Empenhado (R$)\n3;10,00\n4;dez\n5;R$ 1,00\n")
    _write(f"{root}/entrada/c.csv", "Código Órgão Superior\n6\n")
    lines = csv_folder_lines(spark, f"{root}/entrada")
    amount = "valor_empenhado_(r$)"
    report = csv_to_staging(lines, append_parquet(f"{root}/staging"), amounts=[amount])
    assert {r["caminho"]: (r["status"], r["linhas"], r["motivo"]) for r in report.collect()} == {
        "entrada/a.csv": ("loaded", 2, None),
        "entrada/b.csv": ("rejected", 0, "data lines with unreadable amounts: 2"),
        "entrada/c.csv": ("loaded", 1, None),
    }
    staged = spark.read.parquet(f"{root}/staging").select("código_órgão_superior", F.col(f"`{amount}`"))
    assert sorted(tuple(r) for r in staged.collect()) == [("1", 1500.5), ("2", None), ("6", None)]
    # without named amount columns the text is kept as it is
    assert file_report(lines).where("status = 'loaded'").count() == 3


def test_staging_rows_do_not_shuffle_lines_by_file(spark, sf001):
    lines = tables.read(spark, sf001, "csv_linhas")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = staging_rows(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan

"""Streaming jobs on a small landed bronze built here, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from erario.sources.bronze import bronze_schema
from erario.sources.lake import Lake, land_dated
from erario.sources.versions import find_version
from erario.streaming import silver_stream as ss
from erario.streaming.changelog import current_values, write_changes
from tests.conftest import as_multiset

COLUMNS = [
    "ano_e_mes_do_lancamento", "codigo_orgao_superior", "nome_orgao_superior", "valor_empenhado_r", "valor_pago_r",
    "load_timestamp", "source_file_name", "year", "month", "day",
]


def _rows(day: str, period: str, pago: str, n: int):
    ts = dt.datetime(2025, 1, 1, 12)
    y, m, d = day.split("-")
    # made-up bronze postings for the test
    return [(period, "26000", "Saúde", "10,00", pago, ts, "f.csv", y, m, d)] * n


def test_streams_resume_after_a_stop(spark, scratch):
    lake = Lake(os.path.join(scratch, "stream", uuid.uuid4().hex[:8]))
    schema = bronze_schema(COLUMNS)
    first = _rows("2025-03-01", "2025/02", "1,50", 3) + _rows("2025-03-02", "2025/03", "n/d", 2)
    late = _rows("2025-04-01", "2025/02", "2,00", 1) + _rows("2025-04-02", "2024/12", "1.000,00", 1)
    expected_rows = first + late
    for wave in (first, late):
        land_dated(spark.createDataFrame(wave, schema), lake.bronze)
        for start in (ss.start_silver_stream, ss.start_monthly_totals_stream, ss.start_late_postings_stream, ss.start_day_summary_stream):
            q = start(spark, lake.bronze, schema, lake, max_files_per_trigger=1)
            q.awaitTermination()
            q.stop()
    silver = ss.publish_silver(spark, lake)
    assert silver.count() == len(expected_rows)
    assert spark.table("silver_db.tb_stg_governo_gastos_stream").count() == len(expected_rows)
    got = as_multiset(silver.select("ano", "mes", "cd_orgao_superior", "vl_pago_r").collect())
    assert got == as_multiset(
        [(2025, 2, 26000, Decimal("1.50"))] * 3 + [(2025, 3, 26000, None)] * 2
        + [(2025, 2, 26000, Decimal("2.00")), (2024, 12, 26000, Decimal("1000.00"))]
    )
    totals = as_multiset(ss.current_monthly_totals(spark, lake).collect())
    assert totals == as_multiset([
        (2025, 2, 26000, Decimal("40.00"), Decimal("6.50"), 4),
        (2025, 3, 26000, Decimal("20.00"), None, 2),
        (2024, 12, 26000, Decimal("10.00"), Decimal("1000.00"), 1),
    ])
    late = [(r["ano"], r["mes"], r["year"], r["month"], r["atraso_meses"]) for r in ss.read_late_postings(spark, lake).collect()]
    assert late == [(2024, 12, "2025", "04", 4)]
    # both files' rows of a day count, and the one file counts once for each
    assert as_multiset(ss.current_day_summary(spark, lake).collect()) == as_multiset([
        ("2025", "03", "01", 3, 1, 1), ("2025", "03", "02", 2, 1, 1), ("2025", "04", "01", 1, 1, 1), ("2025", "04", "02", 1, 1, 1)])


def test_a_file_whose_rows_come_late_counts_once(spark, scratch):
    lake = Lake(os.path.join(scratch, "stream", uuid.uuid4().hex[:8]))
    schema = bronze_schema(COLUMNS)
    day = _rows("2025-03-01", "2025/02", "1,50", 2)
    other = [(*r[:6], "g.csv", *r[7:]) for r in day]
    for wave in (day, other[:1], day[:1] + other):
        land_dated(spark.createDataFrame(wave, schema), lake.bronze)
        ss.start_day_summary_stream(spark, lake.bronze, schema, lake, max_files_per_trigger=1).awaitTermination()
    assert [tuple(r) for r in ss.current_day_summary(spark, lake).collect()] == [("2025", "03", "01", 6, 2, 2)]


def test_changelog_stays_short_and_ignores_replayed_batches(spark, scratch):
    path = os.path.join(scratch, "changelog", uuid.uuid4().hex[:8])
    write = write_changes(path, ["k"], compact_after=3)
    expected = {}
    for batch in range(12):
        rows = [(batch % 5, batch), (None, -batch)]
        expected.update(rows)
        write(spark.createDataFrame(rows, "k int, total int"), batch)
        # the stream died before it noted the batch, and repeats it
        write(spark.createDataFrame(rows, "k int, total int"), batch)
        assert len(find_version(spark, path).folders) <= 3
        assert {r["k"]: r["total"] for r in current_values(spark, path, ["k"]).collect()} == expected

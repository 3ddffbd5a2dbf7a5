"""The write jobs' results against DuckDB over the same tables, run-time
stamps (dt_processamento, dt_carga) aside."""

from __future__ import annotations

import glob
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from erario import run
from erario.functions.names import fold_name
from erario.operators.cleaning import to_silver
from erario.operators.star import fact_rows
from erario.plans.duckdb_rules import SILVER_VIEW_SQL
from tests.conftest import as_multiset, data_root

FACT_COLS = (
    "ano, mes, id_orgao, id_gestao, id_unidade_gestora, id_unidade_orcamentaria, vl_empenhado_r, vl_liquidado_r, "
    "vl_pago_r, vl_restos_a_pagar_inscritos_r, vl_restos_a_pagar_cancelado_r, vl_restos_a_pagar_pagos_r"
)
SILVER_FACT = (
    "ano, mes, cd_orgao_superior, cd_gestao, cd_unidade_gestora, cd_unidade_orcamentaria, vl_empenhado_r, "
    "vl_liquidado_r, vl_pago_r, vl_restos_a_pagar_inscritos_r, vl_restos_a_pagar_cancelado_r, vl_restos_a_pagar_pagos_r"
)
DAY = "year, month, day"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    # silver over all days, keeping the extraction day to pick days from
    con.execute(f"CREATE VIEW silver_all AS {SILVER_VIEW_SQL.replace('FROM bronze_lancamentos', f', {DAY} FROM bronze_lancamentos')}")
    return con


def _day(duck, agg: str) -> tuple:
    return duck.execute(f"SELECT {agg}(struct_pack(y := year, m := month, d := day)) FROM bronze_lancamentos").fetchone()[0]


def _silver_of_day(duck, day: dict, cols: str = "*") -> list:
    where = "year = ? AND month = ? AND day = ?"
    return duck.execute(f"SELECT {cols} FROM silver_all WHERE {where}", [day["y"], day["m"], day["d"]]).fetchall()


def test_bronze_to_silver(spark, folder, duck):
    out = run.bronze_to_silver(spark, folder)
    cols = [c for c in out.columns if c != "dt_processamento"]
    expected = _silver_of_day(duck, _day(duck, "max"), ", ".join(cols))
    assert as_multiset(out.select(*cols).collect()) == as_multiset(expected)


def test_silver_to_gold(spark, folder, duck):
    out = run.silver_to_gold(spark, folder)
    expected = duck.execute(f"SELECT {SILVER_FACT} FROM silver_all").fetchall()
    assert as_multiset(out.select(*FACT_COLS.split(", ")).collect()) == as_multiset(expected)


def test_daily_batch_refresh(spark, folder, duck):
    out = run.daily_batch_refresh(spark, folder)
    day = _day(duck, "max")
    params = [day["y"], day["m"], day["d"]]
    day_fact = duck.execute(
        f"SELECT {SILVER_FACT} FROM silver_all WHERE year = ? AND month = ? AND day = ?", params
    ).fetchall()
    kept = duck.execute(
        f"""SELECT {FACT_COLS} FROM gold_fato_gastos f WHERE NOT EXISTS (
              SELECT 1 FROM silver_all s WHERE s.year = ? AND s.month = ? AND s.day = ?
              AND s.ano IS NOT DISTINCT FROM f.ano AND s.mes IS NOT DISTINCT FROM f.mes)""",
        params,
    ).fetchall()
    assert as_multiset(out.select(*FACT_COLS.split(", ")).collect()) == as_multiset(kept + day_fact)


def test_silver_snapshot_overwrite(spark, folder, duck):
    out = run.silver_snapshot_overwrite(spark, folder)
    cols = [c for c in out.columns if c != "dt_processamento"]
    dropped = [c for c in cols if c.startswith("vl_restos_a_pagar_")]
    assert len(dropped) == 3 and out.columns[-1] == "dt_processamento"
    select = ", ".join("NULL" if c in dropped else c for c in cols)
    expected = _silver_of_day(duck, _day(duck, "max"), select)
    assert as_multiset(out.select(*cols).collect()) == as_multiset(expected)


def test_touched_months_rebuild(spark, folder, duck):
    out = run.touched_months_rebuild(spark, folder)
    day = _day(duck, "max")
    params = [day["y"], day["m"], day["d"]]
    touched = """EXISTS (SELECT 1 FROM silver_all s WHERE s.year = ? AND s.month = ? AND s.day = ?
                 AND s.ano IS NOT DISTINCT FROM f.ano AND s.mes IS NOT DISTINCT FROM f.mes)"""
    kept = duck.execute(f"SELECT {FACT_COLS} FROM gold_fato_gastos f WHERE NOT {touched}", params).fetchall()
    rebuilt = duck.execute(f"SELECT {SILVER_FACT} FROM silver_all f WHERE {touched}", params).fetchall()
    assert len(rebuilt) > len(_silver_of_day(duck, day))
    assert as_multiset(out.select(*FACT_COLS.split(", ")).collect()) == as_multiset(kept + rebuilt)


def test_silver_without_reloads(spark, folder, duck):
    out = run.silver_without_reloads(spark, folder)
    cols = [c for c in out.columns if c != "dt_processamento"]
    expected = duck.execute(f"""SELECT {", ".join(cols)} FROM silver_all s WHERE (load_timestamp, year, month, day) = (
        SELECT max((load_timestamp, year, month, day)) FROM silver_all x WHERE x.source_file_name = s.source_file_name)""").fetchall()
    assert as_multiset(out.select(*cols).collect()) == as_multiset(expected)
    assert out.groupBy("source_file_name").agg(F.count_distinct("load_timestamp").alias("n")).where("n > 1").count() == 0


def test_fact_version_rollback(spark, folder, duck):
    rows = run.fact_version_rollback(spark, folder).collect()
    months = {n: {tuple(r)[1:] for r in rows if r["versao"] == n} for n in (1, 2, 3)}
    assert months[1] == months[3] != months[2] and len(rows) == sum(map(len, months.values()))
    given = duck.execute("SELECT ano, mes, count(*), CAST(sum(vl_pago_r) AS DECIMAL(28,2)), max(dt_carga) FROM gold_fato_gastos GROUP BY ALL").fetchall()
    assert as_multiset(months[1]) == as_multiset(given)
    assert spark.table("gold_db.ft_despesas").count() == sum(r[2] for r in given)


def test_csv_to_gold_equals_the_steps_on_their_own(spark, folder):
    fact = run.csv_to_gold(spark, folder)
    loaded = run.csv_file_report(spark, folder).agg(F.sum("linhas")).first()[0]
    assert fact.count() == loaded > 0 and fact.select("dt_carga").distinct().count() == 1
    staged = fact_rows(to_silver(run.csv_to_staging(spark, folder)))
    assert as_multiset(fact.drop("dt_carga").collect()) == as_multiset(staged.drop("dt_carga").collect())
    for table in ("dim_orgao", "dim_gestao", "dim_unidade_gestora", "dim_unidade_orcamentaria", "dim_tempo", "ft_despesas"):
        assert spark.table(f"gold_db.{table}").count() > 0


def test_numeric_amount_load_rejects_whole_files(spark, folder):
    got = {r["caminho"]: r for r in run.csv_numeric_amount_load(spark, folder).collect()}
    report = {r["caminho"]: r["linhas"] for r in run.csv_file_report(spark, folder).where("status = 'loaded'").collect()}
    assert set(got) == set(report)
    amounts: dict[str, list] = {p: [] for p in report}
    rows = run.csv_to_staging(spark, folder).select("source_file_name", "`valor_empenhado_(r$)`").collect()
    for name, text in rows:
        text = None if text is None else text.replace(".", "").replace(",", ".").strip(" ")
        amounts[f"entrada/{name}"].append(text)
    for path, texts in amounts.items():
        unread = sum(t is not None and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) for t in texts)
        r = got[path]
        assert (r["status"], r["linhas"], r["ilegiveis"]) == (("rejected", 0, unread) if unread else ("loaded", report[path], 0))
        known = [float(t) for t in texts if t is not None] if not unread else []
        assert r["total_empenhado"] == (pytest.approx(sum(known)) if known else None)


def _rows(duck, sql: str) -> list[dict]:
    found = duck.execute(sql)
    names = [d[0] for d in found.description]
    return [dict(zip(names, r)) for r in found.fetchall()]


def test_gold_full_dictionary(spark, folder, duck):
    fact = run.gold_full_dictionary(spark, folder)
    codes = ["orgao_superior", "orgao_subordinado", "gestao", "unidade_gestora", "unidade_orcamentaria", "funcao", "subfuncao", "programa_orcamentario"]
    duck.execute(f"CREATE OR REPLACE VIEW silver_acao AS {SILVER_VIEW_SQL.replace('FROM bronze_lancamentos', ', codigo_acao FROM bronze_lancamentos')}")
    expected = duck.execute(f"""SELECT ano, mes, {", ".join(f"cd_{c}" for c in codes)}, nullif(trim(codigo_acao, ' '), ''), cd_categoria_economica,
        {SILVER_FACT[SILVER_FACT.index("vl_"):]} FROM silver_acao""").fetchall()
    assert as_multiset(fact.drop("dt_carga").collect()) == as_multiset(expected)
    for name in ("orgao_subordinado", "funcao", "subfuncao", "programa_orcamentario", "acao", "categoria_economica"):
        dim, key = spark.table(f"gold_db.dim_{name}"), f"id_{name}"
        assert dim.count() == dim.select(key).distinct().count() == fact.select(key).dropna().distinct().count() > 0
        assert fact.join(dim, key).count() == fact.dropna(subset=[key]).count()
    assert spark.table("gold_db.ft_despesas_completa").count() == len(expected)


def test_gold_repaired_codes(spark, folder, duck):
    pairs = [("cd_orgao_superior", "nm_orgao_superior"), ("cd_gestao", "nm_gestao"), ("cd_unidade_gestora", "nm_unidade_gestora"),
             ("cd_unidade_orcamentaria", "nm_unidade_orcamentaria")]
    silver, known = _rows(duck, "SELECT * FROM silver_all"), defaultdict(set)
    for r in silver:
        for code, name in pairs:
            if r[code] is not None and r[code] >= 0 and fold_name(r[name]) not in (None, "", "sem informacao"):
                known[code, fold_name(r[name])].add(r[code])
    expected = []
    for r in silver:
        repaired = 0
        for code, name in pairs:
            found = known.get((code, fold_name(r[name])), ())
            if (r[code] is None or r[code] < 0) and len(found) == 1:
                r[code], repaired = next(iter(found)), repaired + 1
        expected.append((*(r[c] for c in SILVER_FACT.split(", ")), repaired))
    out = run.gold_repaired_codes(spark, folder)
    assert out.columns == [*FACT_COLS.split(", "), "dt_carga", "reparados"] and sum(r[-1] for r in expected) > 0
    assert as_multiset(out.drop("dt_carga").collect()) == as_multiset(expected)


def test_expected_month_totals(spark, folder, duck):
    first = """(load_timestamp, year, month, day) = (SELECT min((load_timestamp, year, month, day)) FROM silver_all x WHERE x.source_file_name = s.source_file_name)"""
    totals, latest = defaultdict(Counter), duck.execute("SELECT max(CAST(year AS INT) * 12 + CAST(month AS INT)) FROM silver_all").fetchone()[0]
    for r in _rows(duck, f"SELECT * FROM silver_all s WHERE {first} AND ano IS NOT NULL AND mes BETWEEN 1 AND 12"):
        age = int(r["year"]) * 12 + int(r["month"]) - r["ano"] * 12 - r["mes"]
        if 0 <= age <= 24:
            totals[r["ano"], r["mes"]][age] += r["vl_pago_r"] or 0
    own = {m: min(24, latest - m[0] * 12 - m[1]) for m in totals}
    upto = lambda m, k: sum(v for age, v in totals[m].items() if age <= k)

    def growth(k):
        older = [m for m in totals if own[m] > k]
        after, before = sum(upto(m, k + 1) for m in older), sum(upto(m, k) for m in older)
        return float(after) / float(before) if after > 0 and before > 0 else 1.0

    got = {(r["ano"], r["mes"]): r for r in run.expected_month_totals(spark, folder).collect()}
    assert set(got) == set(totals)
    for m, r in got.items():
        assert (r["idade"], r["total_atual"]) == (own[m], upto(m, own[m]))
        assert r["previsao"] == pytest.approx(float(upto(m, own[m])) * math.prod(growth(k) for k in range(own[m], 24)))

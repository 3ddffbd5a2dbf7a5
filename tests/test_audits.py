"""Audits against answers worked out by hand, on a few made-up postings."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from erario.operators.loads import latest_loads
from erario.plans import audits
from tests.conftest import as_multiset

FACT = ("ano int, mes int, id_orgao int, id_gestao int, id_unidade_gestora int, id_unidade_orcamentaria int, "
        "vl_empenhado_r decimal(18,2), vl_liquidado_r decimal(18,2), vl_pago_r decimal(18,2)")


def _fact(spark, rows):
    money = lambda v: None if v is None else Decimal(str(v))
    return spark.createDataFrame([(*r[:6], *map(money, r[6:])) for r in rows], FACT)


def test_equal_facts_do_not_differ(spark):
    rows = [(2025, 1, 1, 1, 1, 1, 5, 4, None), (2025, 1, 1, 1, 1, 1, 5, 4, None), (None, None, None, 1, 1, 1, -1, 0, 2)]
    assert audits.fact_differences(_fact(spark, rows), _fact(spark, rows[::-1])).count() == 0


def test_lost_doubled_and_stale_months(spark):
    same, late = (2025, 1, 1, 1, 1, 1, 5, 5, 5), (2025, 2, 1, 1, 1, 1, 7, 0, "0.01")
    gold = [same, late, late, (None, 3, None, 1, 1, 1, 1, 1, 1), (2025, 4, 2, 1, 1, 1, None, None, None)]
    bronze = [same, late, (None, 3, None, 1, 1, 1, 1, 1, 3), (2025, 5, 2, 1, 1, 1, 0, None, 0)]
    found = audits.fact_differences(_fact(spark, gold), _fact(spark, bronze))
    d = Decimal
    assert as_multiset(found.collect()) == as_multiset([
        (2025, 2, 1, 2, 1, d(7), d(0), d("0.01")),
        (None, 3, None, 1, 1, d(0), d(0), d(-2)),
        (2025, 4, 2, 1, 0, d(0), d(0), d(0)),
        (2025, 5, 2, 0, 1, d(0), d(0), d(0)),
    ])


def test_names_of_a_code_over_time(spark):
    rows = [
        (2024, 1, 7, "Saúde"), (2024, 1, 7, "SAUDE "), (2024, 1, 7, "Bem Estar"),  # one name, written in two ways
        (2024, 2, 7, "B"), (2024, 2, 7, "a"),  # a tie goes to the least name
        (2024, 3, 7, None), (2024, 4, 7, "Sem  informação"),  # no name: the run goes on
        (2024, 5, 7, "A"),
        (2025, 1, 7, "saude"),  # a name that returns starts a run of its own
        (2025, 13, 7, "x"), (None, 1, 7, "x"), (2025, 1, -1, "x"), (2025, 1, None, "x"),
    ]
    columns = "ano int, mes int, cd_orgao_superior int, nm_orgao_superior string"
    silver = spark.createDataFrame(rows, columns).selectExpr(
        "*", *(f"cast(null as {t}) as {c}" for n in ("gestao", "unidade_gestora", "unidade_orcamentaria") for c, t in ((f"cd_{n}", "int"), (f"nm_{n}", "string"))))
    got = audits.code_name_history(silver).collect()
    assert sorted((r["primeiro_periodo"], r["ultimo_periodo"], r["nome"]) for r in got) == [
        (202401, 202401, "saude"), (202402, 202405, "a"), (202501, 202501, "saude")]
    assert {r["nome_original"] for r in got} <= {"Saúde", "SAUDE ", "a", "A", "saude"}
    assert {(r["dimensao"], r["codigo"]) for r in got} == {("orgao", 7)}


def test_leading_digits(spark):
    paid = ["0.05", "-120.00", "1.00", "0.00", None, "99.10"]
    rows = [(2025, 1, 3, 1, 1, 1, 0, 0, v) for v in paid] + [(2025, 1, None, 1, 1, 1, 0, 0, 1), (2025, 1, 4, 1, 1, 1, 0, 0, 0)]
    got = sorted(audits.first_digit_audit(_fact(spark, rows)).collect(), key=lambda r: r["digito"])
    assert [(r["id_orgao"], r["digito"], r["linhas"]) for r in got] == [(3, d, n) for d, n in enumerate([2, 0, 0, 0, 1, 0, 0, 0, 1], 1)]
    expected = [math.log10(1 + 1 / d) for d in range(1, 10)]
    assert [r["esperado"] for r in got] == pytest.approx(expected) and [r["observado"] for r in got][:2] == [0.5, 0]
    deviation = sum(abs(r["observado"] - e) for r, e in zip(got, expected)) / 9
    assert {round(r["desvio_medio"], 12) for r in got} == {round(deviation, 12)}


def test_payments_that_recur(spark):
    pay = lambda ano, mes, value=10, unit=1: (ano, mes, 1, 1, unit, 1, 0, 0, value)
    rows = [pay(2024, 12), pay(2025, 1), pay(2025, 1), pay(2025, 3), pay(2025, 5), pay(2025, 6), pay(2025, 1, 11), pay(2025, 1, unit=None), pay(2025, 1, unit=None),
            pay(2025, 1, -5), pay(2025, 1, -5)]
    got = audits.repeated_payments(_fact(spark, rows)).select("valor", "primeiro_periodo", "ultimo_periodo", "pagamentos", "meses")
    assert sorted(map(tuple, got.collect())) == [(10, 202412, 202501, 3, 2), (10, 202505, 202506, 2, 2)]


def test_oldest_bills_are_settled_first(spark):
    row = lambda ano, mes, verified, paid, unit=1: (ano, mes, 1, 1, unit, 1, 0, verified, paid)
    rows = [row(2025, 1, 100, 30), row(2025, 2, 50, -20), row(2025, 3, -10, 80), row(2025, 4, 5, None),  # owes 100, 70, 0, 5; settles 30 + 90
            row(2024, 12, 40, 0), row(2025, 1, 10, 10, unit=2), row(2025, 9, 0, 0, unit=3)]
    d = Decimal
    assert sorted(map(tuple, audits.unpaid_ageing_by_unit(_fact(spark, rows)).collect())) == [
        (1, 2024, 12, d(40), d(40), 0), (1, 2025, 2, d(70), d(50), 7), (1, 2025, 4, d(5), d(5), 5)]


def test_the_latest_load_of_each_file_counts(spark):
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [("a", old, "2025", "01", "09", 1), ("a", new, "2025", "01", "03", 2), ("a", new, "2025", "01", "04", 3), ("a", new, "2025", "01", "04", 3),
            ("A", old, "2024", "12", "31", 4)]
    bronze = spark.createDataFrame(rows, "source_file_name string, load_timestamp timestamp, year string, month string, day string, x int")
    kept = latest_loads(bronze)
    assert sorted(r["x"] for r in kept.collect()) == [3, 3, 4] and kept.columns == bronze.columns
    assert "Window" not in kept._jdf.queryExecution().optimizedPlan().toString()

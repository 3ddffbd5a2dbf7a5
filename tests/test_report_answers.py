"""Reports against answers worked out by hand, on a few made-up postings with
NULL keys, a repeated row, a gap between months and a tie."""

from __future__ import annotations

from decimal import Decimal

import pytest

from erario.plans import reports, silver_reports
from tests.conftest import as_multiset

POSTINGS = [
    # ano, mes, id_orgao, id_gestao, id_unidade_gestora, vl_pago_r
    (2024, 12, 1, 10, 100, Decimal("100.00")),
    (2025, 1, 1, 10, 100, Decimal("150.00")),
    (2025, 1, 1, 10, 100, Decimal("150.00")),
    (2025, 2, 1, None, 200, Decimal("300.00")),
    (2025, 4, 1, 10, 300, Decimal("50.00")),
    (2024, 5, None, 10, None, Decimal("0.00")),
    (2025, 2, None, 10, None, None),
    (None, 1, 1, 10, 100, Decimal("7.00")),
]
COLUMNS = "ano int, mes int, id_orgao int, id_gestao int, id_unidade_gestora int, vl_pago_r decimal(18,2)"


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(POSTINGS, COLUMNS)


def _same(df, expected) -> None:
    money = {i for i, f in enumerate(df.schema) if f.dataType.typeName() == "decimal"}
    rows = [tuple(Decimal(v) if i in money and v is not None else v for i, v in enumerate(r)) for r in expected]
    assert as_multiset(df.collect()) == as_multiset(rows)


def test_year_over_year(fact):
    _same(reports.year_over_year_by_agency(fact), [
        (1, 2024, 100, None, None),
        (1, 2025, 650, 100, 5.5),
        (None, 2024, 0, None, None),
        (None, 2025, None, 0, None),
    ])


def test_month_over_month(fact):
    _same(reports.month_over_month_change(fact), [
        (1, 2024, 12, 100, None, None),
        (1, 2025, 1, 300, 100, 200),
        (1, 2025, 2, 300, 300, 0),
        (1, 2025, 4, 50, None, None),
        (None, 2024, 5, 0, None, None),
        (None, 2025, 2, None, None, None),
    ])


def test_top_units_break_ties_by_id(fact):
    _same(reports.top_units_per_agency(fact, 2025, k=2), [(1, 1, 100, 300), (1, 2, 200, 300)])


def test_spending_cube_tells_null_groups_from_subtotals(spark):
    rows = [(2025, 1, 1, 10, 1, Decimal(5)), (2025, 1, 1, 10, 1, Decimal(5)), (2025, 1, None, 10, 1, None)]
    _same(reports.spending_cube(spark.createDataFrame(rows, COLUMNS)), [
        (2025, 1, 10, 0, 10, 2), (2025, None, 10, 0, None, 1),
        (2025, 1, None, 1, 10, 2), (2025, None, None, 1, None, 1),
        (2025, None, 10, 2, 10, 3),
        (2025, None, None, 3, 10, 3),
        (None, 1, 10, 4, 10, 2), (None, None, 10, 4, None, 1),
        (None, 1, None, 5, 10, 2), (None, None, None, 5, None, 1),
        (None, None, 10, 6, 10, 3),
        (None, None, None, 7, 10, 3),
    ])


def test_agency_hierarchy_subtotals(spark):
    rows = [(2025, 1, 11, 111, Decimal(5)), (2025, 1, 11, 112, None), (2025, 1, None, 113, Decimal(2)), (2024, 1, 11, 111, Decimal(9))]
    silver = spark.createDataFrame(
        rows, "ano int, cd_orgao_superior int, cd_orgao_subordinado int, cd_unidade_gestora int, vl_pago_r decimal(18,2)")
    _same(silver_reports.agency_hierarchy_rollup(silver, 2025), [
        (3, 1, 11, 111, 5, 1), (3, 1, 11, 112, None, 1), (3, 1, None, 113, 2, 1),
        (2, 1, 11, None, 5, 2), (2, 1, None, None, 2, 1),
        (1, 1, None, None, 7, 3),
        (0, None, None, None, 7, 3),
    ])

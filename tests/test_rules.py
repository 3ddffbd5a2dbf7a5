"""Cleaning and formatting rules on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.functions import (
    answer_text,
    cells_text,
    format_brl,
    normalized_name,
    parse_brl,
    parse_code,
    period_month,
    period_year,
    reference_date,
    semester,
    silver_name,
    staging_name,
)
from erario.functions.money import staging_amount
from erario.functions.names import fold_name
from erario.operators.cleaning import find_period_column, normalize_columns, to_silver

AMOUNTS = [
    ("R$ 1.500,00", Decimal("1500.00")),
    ("1.500", Decimal("1500.00")),
    ("1.234.567,89", Decimal("1234567.89")),
    ("-1.500,50", Decimal("-1500.50")),
    ("R$ -1,50", Decimal("-1.50")),
    ("1,005", Decimal("1.01")),
    ("-1,005", Decimal("-1.01")),
    ("1500.50", Decimal("150050.00")),
    ("1234,56", Decimal("1234.56")),
    ("  9.999,99  ", Decimal("9999.99")),
    ("9.999.999.999.999.999,99", Decimal("9999999999999999.99")),
    ("10.000.000.000.000.000,00", None),
    ("0000000000000001,00", Decimal("1.00")),
    ("00000000000000001,00", None),  # 17 digits before the comma
    ("-R$ 1,50", None),
    ("(1,00)", None),
    ("1,2,3", None),
    ("abc", None),
    ("n/d", None),
    ("r$ 1,00", None),
    ("R$ 1,00", None),
    ("1,50\n", None),
    ("1e5", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_brl(spark):
    df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
    got = [r[0] for r in df.select(parse_brl(F.col("t"))).collect()]
    assert got == [v for _, v in AMOUNTS]


CODES = [
    ("00001", 1), (" 12 ", 12), ("12.7", 12), ("26000.0", 26000), ("-1", -1), ("+5", 5), ("26000.", 26000),
    ("20TP", None), ("3000000000", None), ("", None), (None, None), ("1 2", None), ("12\n", None), (".5", None),
]


def test_parse_code(spark):
    df = spark.createDataFrame([(t,) for t, _ in CODES], "t string")
    assert [r[0] for r in df.select(parse_code(F.col("t"))).collect()] == [v for _, v in CODES]


PERIODS = [
    ("2025/01", 2025, 1), ("2025/3", 2025, 3), ("2025/06/30", 2025, 6), ("2025/13", 2025, 13), ("03/2025", 3, 2025),
    ("2025", 2025, None), ("2025-01", None, None), ("", None, None), (None, None, None), (" 2025/01", None, 1),
    ("2025/", 2025, None), ("/01", None, 1), ("+2025/-1", 2025, -1), ("99999999999/01", None, 1),
]


def test_period_split(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PERIODS], "t string")
    got = [tuple(r) for r in df.select(period_year(F.col("t")), period_month(F.col("t"))).collect()]
    assert got == [(a, m) for _, a, m in PERIODS]


def test_semester_and_reference_date(spark):
    df = spark.createDataFrame([(2025, 1), (2025, 6), (2025, 7), (2025, 13), (2025, None), (None, 3), (3, 1)], "a int, m int")
    got = [tuple(r) for r in df.select(reference_date(F.col("a")), semester(F.col("m"))).collect()]
    assert got == [
        (dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 1), 2), (dt.date(2025, 1, 1), 2),
        (dt.date(2025, 1, 1), None), (None, 1), (dt.date(3, 1, 1), 1),
    ]


def test_format_brl(spark):
    values = ["1234567.89", "-1500.50", "0", "-0.05", "42", "9999999999999999.99", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    got = [r[0] for r in df.select(format_brl(F.col("v"))).collect()]
    assert got == [
        "R$ 1.234.567,89", "R$ -1.500,50", "R$ 0,00", "R$ -0,05", "R$ 42,00", "R$ 9.999.999.999.999.999,99", None
    ]


def test_format_then_parse_round_trip(spark):
    values = ["0.01", "-0.99", "1000", "123456789.12", "-9999999999999999.99"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    back = df.select("v", parse_brl(format_brl(F.col("v"))).alias("w")).collect()
    assert all(r["v"] == r["w"] for r in back)


def test_cells_text_keeps_null_places(spark):
    df = spark.createDataFrame([(1, None, Decimal("-1500.50"))], "a int, b string, c decimal(18,2)")
    assert df.select(cells_text("a", "b", "c")).first()[0] == "1 |  | -1500.50"


ANSWERS = [
    ("1234567.89", "R$ 1.234.567,89"),
    ("42", "R$ 42,00"),
    ("-1500.5", "R$ -1.500,50"),
    ("1,234.5", "R$ 1.234,50"),
    ("Saúde", "Saúde"),
    ("Saúde | 10.50", "Saúde | 10.50"),
    ("26000 | 10.50", "26000 | 10.50"),
    ("", ""),
]


def test_answer_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in ANSWERS], "t string")
    assert [r[0] for r in df.select(answer_text(F.col("t"))).collect()] == [a for _, a in ANSWERS]


HEADERS = [
    ("Código Órgão Superior", "código_órgão_superior", "codigo_orgao_superior", "cd_orgao_superior"),
    ("Valor Pago (R$)", "valor_pago_(r$)", "valor_pago_r", "vl_pago_r"),
    ("Nome - Ação", "nome_-_ação", "nome__acao", "nm_acao"),
    # "nome" inside "anomes" is abbreviated too: the rule replaces substrings
    ("Ano/Mês", "ano/mês", "anomes", "anms"),
    ("Sobrenome", "sobrenome", "sobrenome", "sobrenm"),
    ("Valor", "valor", "valor", "vl"),
    ("Ano e mês do lançamento", "ano_e_mês_do_lançamento", "ano_e_mes_do_lancamento", "ano_e_mes_do_lancamento"),
]


@pytest.mark.parametrize("raw,staging,normal,silver", HEADERS)
def test_name_rules(raw, staging, normal, silver):
    assert staging_name(raw) == staging
    assert normalized_name(raw) == normal
    assert silver_name(normal) == silver


def test_fold_name():
    assert fold_name("  Secretaria   de  SAÚDE ") == "secretaria de saude"
    assert fold_name("Sem informação") == "sem informacao"
    assert fold_name(None) is None


@pytest.mark.parametrize(
    "columns,chosen",
    [
        (["ano_mes", "ano_e_mes_do_lancamento"], "ano_e_mes_do_lancamento"),
        (["ano_mes", "mes_ano_lancamento"], "mes_ano_lancamento"),
        (["id", "plano_mestre", "ano_mes"], "plano_mestre"),
        (["periodo", "valor"], "periodo"),
    ],
)
def test_period_column_detection(columns, chosen):
    assert find_period_column(columns) == chosen


def test_colliding_names_fail(spark):
    df = spark.createDataFrame([("a", "b")], ["Código X", "codigo_x"])
    with pytest.raises(ValueError, match="colliding"):
        normalize_columns(df)
    empty = spark.createDataFrame([("a",)], ["(%)"])
    with pytest.raises(ValueError, match="empty"):
        to_silver(empty)


def test_to_silver_types_and_order(spark):
    # made-up bronze rows for the test
    rows = [
        ("2025/03", " 00012 ", "Órgão A", "R$ 1.234,56", "x", "f.csv", "2025", "03", "07"),
        ("2025/3", "20TP", None, "n/d", None, "f.csv", "2025", "03", "07"),
    ]
    df = spark.createDataFrame(
        rows,
        "ano_e_mes_do_lancamento string, codigo_orgao_superior string, nome_orgao_superior string, "
        "valor_pago_r string, observacao string, source_file_name string, year string, month string, day string",
    )
    now = dt.datetime(2025, 3, 8, 12, 0, tzinfo=dt.timezone.utc)
    out = to_silver(df, now)
    assert out.columns == [
        "ano_e_mes_do_lancamento", "cd_orgao_superior", "nm_orgao_superior", "vl_pago_r", "observacao",
        "source_file_name", "ano", "mes", "dt_processamento",
    ]
    got = out.collect()
    assert (got[0]["cd_orgao_superior"], got[0]["vl_pago_r"], got[0]["ano"], got[0]["mes"]) == (
        12, Decimal("1234.56"), 2025, 3,
    )
    assert (got[1]["cd_orgao_superior"], got[1]["vl_pago_r"], got[1]["nm_orgao_superior"]) == (None, None, None)
    assert got[0]["dt_processamento"] == got[1]["dt_processamento"]


def test_duplicate_row_groups_null_versus_empty(spark):
    from erario.plans.quality import duplicate_row_groups

    # made-up bronze rows: a NULL and an empty text must not count as equal
    schema = "a string, source_file_name string, load_timestamp timestamp, year string, month string, day string"
    ts = dt.datetime(2025, 1, 1)
    rows = [("x", "f", ts, "2025", "01", "02")] * 3 + [(None, "f", ts, "2025", "01", "02"), ("", "f", ts, "2025", "01", "02")]
    got = [tuple(r) for r in duplicate_row_groups(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("f", ts, "2025", "01", "02", 1, 2)]


def test_duplicate_row_groups_shuffles_digests_not_rows(spark):
    from erario.plans.quality import duplicate_row_groups

    # made-up bronze rows: the same characters, split differently over two columns, are different rows
    schema = "a string, b string, n int, source_file_name string, load_timestamp timestamp, year string, month string, day string"
    load = ("f", dt.datetime(2025, 1, 1), "2025", "01", "02")
    rows = [(a, b, n, *load) for a, b, n in [("xy", "", 1), ("x", "y", 1), ("x", "y", 2), ("x", "y", 1), ("1:x", None, 1), (None, "1:x", 1), (None, None, None), (None, None, None)]]
    found = duplicate_row_groups(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in found.collect()] == [(*load, 2, 2)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_time_dimension_month_start(spark):
    from erario.operators.star import time_dimension

    silver = spark.createDataFrame([(2025, 7), (2025, 13), (None, 2)], "ano int, mes int")
    got = sorted((tuple(r) for r in time_dimension(silver, month_start=True).collect()), key=repr)
    assert got == sorted([(2025, 7, dt.date(2025, 7, 1), 2), (2025, 13, None, 2), (None, 2, None, 1)], key=repr)


def test_staging_amounts_are_plain_decimal_numbers(spark):
    texts = {"1.500,5": 1500.5, " 7 ": 7.0, "-,5": -0.5, "1d": None, "0x1p3": None, "NaN": None, "Infinity": None, "1e3": None, "R$ 1,00": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(staging_amount(F.col("t"))).collect()] == list(texts.values())

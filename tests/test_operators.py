"""Single cleaning and modelling steps on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import types as T

from erario.operators import cleaning, star
from erario.plans import answers


def test_staging_headers_and_abbreviation(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Código Órgão Superior", "Valor Pago (R$)", "Sobrenome"])
    assert cleaning.staging_headers(df).columns == ["código_órgão_superior", "valor_pago_(r$)", "sobrenome"]
    normal = cleaning.normalize_columns(df)
    assert normal.columns == ["codigo_orgao_superior", "valor_pago_r", "sobrenome"]
    assert cleaning.abbreviate_columns(normal).columns == ["cd_orgao_superior", "vl_pago_r", "sobrenm"]


def test_typed_projection_and_prefix_rules(spark):
    df = spark.createDataFrame(
        [("00012", "R$ 1.234,56", "x", "2025/07")], "codigo_a string, valor_b string, nome_c string, ano_mes string"
    )
    typed = cleaning.typed_projection(df)
    assert typed.columns == ["cd_a", "vl_b", "nm_c", "ano_mes"]
    assert tuple(typed.first()) == (12, Decimal("1234.56"), "x", "2025/07")
    with_period = cleaning.period_split(typed)
    assert (with_period.first()["ano"], with_period.first()["mes"]) == (2025, 7)
    numeric = spark.createDataFrame([(Decimal("1.5"), "7")], "vl_x decimal(10,1), cd_y string")
    row = cleaning.cast_code_columns(cleaning.parse_brl_amounts(numeric)).first()
    assert (row["vl_x"], row["cd_y"]) == (Decimal("1.50"), 7)


def test_staging_amount_to_double_is_opt_in(spark):
    df = spark.createDataFrame([("1.500,50",), ("abc",)], "valor_empenhado string")
    got = [r[0] for r in cleaning.staging_amount_to_double(df).collect()]
    assert got == [1500.5, None]
    other = spark.createDataFrame([("1.500,50",)], T.StructType([T.StructField("valor_empenhado_(r$)", T.StringType())]))
    assert cleaning.staging_amount_to_double(other).first()[0] == "1.500,50"


def test_audit_and_processing_columns(spark, scratch):
    path = os.path.join(scratch, "audit", uuid.uuid4().hex[:8])
    spark.createDataFrame([(1,), (2,)], "a int").coalesce(1).write.parquet(path)
    now = dt.datetime(2025, 3, 7, 9, 0, tzinfo=dt.timezone.utc)
    df = cleaning.load_audit_columns(spark.read.parquet(path), now)
    rows = df.collect()
    assert {r["load_timestamp"] for r in rows} == {dt.datetime(2025, 3, 7, 9, 0)}
    assert all(r["source_file_name"].startswith("part-") for r in rows)
    stamped = cleaning.processing_timestamp(df, "dt_carga", now)
    assert stamped.select("dt_carga").distinct().count() == 1


def test_named_dimensions_and_fact(spark):
    silver = spark.createDataFrame(
        [(2025, 7, 1, "A", 2, "B", 3, "C", 4, "D", Decimal("1.00"))],
        "ano int, mes int, cd_orgao_superior int, nm_orgao_superior string, cd_gestao int, nm_gestao string, "
        "cd_unidade_gestora int, nm_unidade_gestora string, cd_unidade_orcamentaria int, "
        "nm_unidade_orcamentaria string, vl_pago_r decimal(18,2)",
    )
    assert star.dim_orgao(silver).columns == ["id_orgao", "nome_orgao"]
    assert star.dim_gestao(silver).first()["nome_gestao"] == "B"
    assert star.dim_unidade_gestora(silver).first()["id_unidade_gestora"] == 3
    assert star.dim_unidade_orcamentaria(silver).first()["nome_unidade_orcamentaria"] == "D"
    assert tuple(star.dim_tempo(silver).first()) == (2025, 7, dt.date(2025, 1, 1), 2)
    fact = star.ft_despesas(silver)
    assert fact.columns == [
        "ano", "mes", "id_orgao", "id_gestao", "id_unidade_gestora", "id_unidade_orcamentaria", "vl_pago_r", "dt_carga",
    ]
    assert star.dim_orgao(silver.drop("nm_orgao_superior")) is None


def test_format_brl_columns_and_row_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.89"), "42", "Saúde", None)], "a decimal(18,2), b string, c string, d decimal(18,2)"
    )
    row = answers.format_brl(df, ["a", "b", "c", "d"]).first()
    assert tuple(row) == ("R$ 1.234.567,89", "R$ 42,00", "Saúde", None)
    assert answers.row_to_text(df).first()[0] == "1234567.89 | 42 | Saúde | "
    assert answers.format_brl(df, ["a"]).schema["b"].dataType == df.schema["b"].dataType

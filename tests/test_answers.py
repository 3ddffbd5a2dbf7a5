"""Read-only SQL gate, row caps and the chat answer."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from erario import run
from erario.functions.text import ERROR_PREFIX, FOUND_PREFIX, NO_DATA_REPLY
from erario.plans import answers, questions
from erario.sources import tables


@pytest.fixture(scope="module")
def gold(spark, sf001):
    g = tables.gold_tables(spark, sf001)
    answers.register_gold_views(g)
    return g


@pytest.mark.parametrize(
    "sql",
    [
        "",
        "   ",
        "DROP TABLE ft_despesas",
        "INSERT INTO ft_despesas SELECT * FROM ft_despesas",
        "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
        "SELECT 1; SELECT 2",
        "CREATE TABLE t AS SELECT 1",
        "SELECT TRANSFORM(ano) USING 'cat' AS (x) FROM ft_despesas",
        "SELECT reflect('java.lang.System', 'exit', 0)",
        "SELECT * FROM parquet.`/etc`",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_gold_sql_refuses_non_queries(spark, gold, sql):
    with pytest.raises(answers.NotAQuery):
        answers.gold_sql(spark, sql)


def test_gold_sql_runs_a_query(spark, gold):
    df = answers.gold_sql(spark, "SELECT count(*) AS n FROM ft_despesas;")
    assert df.first()["n"] == gold["ft_despesas"].count()


def test_default_row_limit(spark, gold):
    fact = gold["ft_despesas"]
    assert questions.default_row_limit(fact).count() == 100
    assert questions.default_row_limit(fact, 7).count() == 7
    assert questions.default_row_limit(fact, "all").count() == fact.count()


def test_query_answer_cases(spark):
    def reply(rows, schema):
        return answers.query_answer(spark.createDataFrame(rows, schema)).first()["resposta"]

    assert reply([(Decimal("1234567.89"),)], "v decimal(28,2)") == FOUND_PREFIX + "R$ 1.234.567,89"
    assert reply([(42,)], "v bigint") == FOUND_PREFIX + "R$ 42,00"
    assert reply([("Saúde",)], "v string") == FOUND_PREFIX + "Saúde"
    assert reply([("Saúde", Decimal("10.50"))], "a string, v decimal(18,2)") == FOUND_PREFIX + "Saúde | 10.50"
    assert reply([(None,)], "v decimal(28,2)") == FOUND_PREFIX
    assert reply([], "v string") == NO_DATA_REPLY


def test_query_answer_uses_first_row_of_an_ordered_result(spark, gold):
    top = questions.top_agencies(gold["ft_despesas"], gold["dim_orgao"], 2025)
    first = top.first()
    got = answers.query_answer(top.select("total_pago")).first()["resposta"]
    whole, cents = f"{first['total_pago']:.2f}".split(".")
    assert got == FOUND_PREFIX + "R$ " + f"{int(whole):,}".replace(",", ".") + "," + cents


def test_query_answer_report(spark, sf001):
    got = {r["caso"]: r["resposta"] for r in run.query_answer(spark, sf001).collect()}
    assert set(got) == {"dois", "um", "vazio"}
    assert got["vazio"] == NO_DATA_REPLY
    assert got["um"].startswith(FOUND_PREFIX + "R$ ")
    assert " | " in got["dois"] and "R$" not in got["dois"]


def test_question_answer_error_reply(spark, gold):
    got = answers.question_answer(spark, "DROP TABLE ft_despesas").first()["resposta"]
    assert got.startswith(ERROR_PREFIX)
    got = answers.question_answer(spark, "SELECT no_such_column FROM ft_despesas").first()["resposta"]
    assert got.startswith(ERROR_PREFIX)


def test_top_agencies_keeps_agencies_without_names(spark):
    fact = spark.createDataFrame(
        [(2025, 1, Decimal("5.00")), (2025, 2, Decimal("7.00")), (2025, 2, Decimal("1.00")), (2025, None, Decimal("99.00")),
         (2025, 3, None), (2024, 4, Decimal("50.00"))],
        "ano int, id_orgao int, vl_pago_r decimal(18,2)",
    )
    dim = spark.createDataFrame([(1, "A"), (1, "a"), (2, "B")], "id_orgao int, nome_orgao string")
    got = [tuple(r) for r in questions.top_agencies(fact, dim, 2025, k=10).collect()]
    assert got == [
        (1, 2, "B", Decimal("8.00")),
        (2, 1, "a", Decimal("5.00")),
        (3, 3, None, None),
        (4, None, None, Decimal("99.00")),
    ]


def test_gold_sql_over_the_published_catalog(spark, sf0001, scratch):
    import os
    import uuid

    from erario.plans import jobs
    from erario.sources.lake import Lake

    # session views of the same names would take precedence over the catalog
    for name in ("ft_despesas", "dim_orgao", "dim_gestao", "dim_unidade_gestora", "dim_unidade_orcamentaria"):
        spark.catalog.dropTempView(name)
    lake = Lake(os.path.join(scratch, "catalog", uuid.uuid4().hex[:8]))
    silver = jobs.write_silver(spark, run.silver_all_days(spark, sf0001), lake)
    gold = jobs.silver_to_gold(spark, silver, lake)
    before = spark.catalog.currentDatabase()
    n = answers.gold_sql(spark, "SELECT count(*) AS n FROM ft_despesas", database="gold_db").first()["n"]
    assert n == gold["ft_despesas"].count() == silver.count()
    assert spark.catalog.currentDatabase() == before
    joined = answers.gold_sql(
        spark,
        "SELECT t.semestre, count(*) AS n FROM ft_despesas f JOIN dim_tempo t ON f.ano = t.ano AND f.mes = t.mes "
        "GROUP BY t.semestre",
        database="gold_db",
    )
    assert sum(r["n"] for r in joined.collect()) == silver.where("ano IS NOT NULL AND mes IS NOT NULL").count()
    reply = answers.question_answer(spark, "SELECT sum(vl_pago_r) FROM ft_despesas WHERE ano = 2025", database="gold_db")
    assert reply.first()["resposta"].startswith(FOUND_PREFIX + "R$ ")


def test_question_answer_runtime_error_reply(spark, gold):
    # division by zero fails only when the query runs (ANSI mode)
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        pytest.skip("division by zero only fails in ANSI mode")
    got = answers.question_answer(spark, "SELECT sum(vl_pago_r) / 0 FROM ft_despesas").first()["resposta"]
    assert got.startswith(ERROR_PREFIX)


def test_gold_sql_refuses_calls_after_many_columns(spark, gold):
    wide = ", ".join(f"{i} AS c{i}" for i in range(40))
    with pytest.raises(answers.NotAQuery):
        answers.gold_sql(spark, f"SELECT {wide}, reflect('java.lang.System', 'nanoTime')")


def test_gold_sql_reads_no_files_by_format_class(spark, gold, sf001):
    source = "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat"
    with pytest.raises(AnalysisException):
        answers.gold_sql(spark, f"SELECT * FROM `{source}`.`{sf001}/region.parquet`")
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"

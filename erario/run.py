"""One entry per job or report, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as Parquet (``bronze_lancamentos``,
``csv_linhas``, ``gold_fato_gastos`` and the four ``gold_dim_*``). Jobs that
write do so into a fresh lake folder under the session's lake root (see
:mod:`erario.config`) and return what they wrote, read back. Reports are
lazy: nothing runs until the caller acts on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.config import business_today, new_lake, run_time
from erario.operators.cleaning import to_silver
from erario.operators.entities import resolve_units, unit_links
from erario.operators.loads import latest_loads
from erario.operators.partitioning import spread_thin_input
from erario.operators.star import code_dimension, fact_rows, star_join as star_join_op, time_dimension
from erario.plans import answers, approx, audits, ingestion, jobs, quality, questions, reports, silver_reports, wide_gold
from erario.schema import BRONZE_DAY_COLUMNS, DIMENSION_BY_TABLE, FACT_SCHEMA
from erario.sources import csv_lines as csv
from erario.sources import lake as lk
from erario.sources import tables
from erario.sources.bronze import bronze_day, bronze_schema, read_landed
from erario.sources.lake import GOLD_DB, SILVER_DB, Lake

DEFAULT_YEAR = 2025
# Typical spending questions and the read-only SQL that answers each over gold.
SAMPLE_QUESTIONS = {
    "Qual foi o total pago em 2025?": "SELECT sum(vl_pago_r) AS total_pago FROM ft_despesas WHERE ano = 2025",
    "Qual órgão mais pagou em 2025?": (
        "SELECT d.nome_orgao, sum(f.vl_pago_r) AS total_pago FROM ft_despesas f "
        "JOIN (SELECT id_orgao, max(nome_orgao) AS nome_orgao FROM dim_orgao GROUP BY id_orgao) d "
        "ON f.id_orgao = d.id_orgao WHERE f.ano = 2025 GROUP BY d.nome_orgao "
        "ORDER BY total_pago DESC, d.nome_orgao LIMIT 10"
    ),
    "Quais foram as despesas de janeiro?": (
        "SELECT ano, mes, id_orgao, vl_pago_r FROM ft_despesas WHERE mes = 1 "
        "ORDER BY ano, id_orgao, vl_pago_r LIMIT 100"
    ),
    "Quanto foi empenhado em novembro?": "SELECT sum(vl_empenhado_r) AS total_empenhado FROM ft_despesas WHERE mes = 11",
}
# A typical ad hoc query over gold: paid per agency and year, with names.
SAMPLE_GOLD_SQL = """
SELECT f.ano, f.id_orgao, d.nome_orgao, sum(f.vl_pago_r) AS total_pago, count(*) AS linhas
FROM ft_despesas f
LEFT JOIN (SELECT id_orgao, max(nome_orgao) AS nome_orgao FROM dim_orgao GROUP BY id_orgao) d
  ON f.id_orgao = d.id_orgao
GROUP BY f.ano, f.id_orgao, d.nome_orgao
"""


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(new_lake(spark, label))


def silver_all_days(spark: SparkSession, tables_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Silver rules over every extraction day of bronze (lazy, not written)."""
    return to_silver(spread_thin_input(tables.bronze(spark, tables_dir)), processed_at or run_time())


def _first_day(bronze: DataFrame, last: bool) -> dt.date:
    agg = F.max if last else F.min
    y, m, d = bronze.select(agg(F.struct(*BRONZE_DAY_COLUMNS)).alias("d")).first()["d"]
    return dt.date(int(y), int(m), int(d))


# ---------------------------------------------------------------- jobs


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the latest extraction day of bronze into silver (written, published)."""
    bronze = tables.bronze(spark, tables_dir)
    out = jobs.bronze_to_silver(spark, bronze, _lake(spark, "bronze-to-silver"))
    return out if out is not None else to_silver(bronze.limit(0), run_time())


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full gold rebuild over all days; returns the written fact.

    Bronze is cleaned once into the silver table; the dimensions and the fact
    then read typed silver columns instead of cleaning bronze again.
    """
    lake = _lake(spark, "silver-to-gold")
    silver = jobs.write_silver(spark, silver_all_days(spark, tables_dir), lake)
    return jobs.silver_to_gold(spark, silver, lake)[lk.FACT_TABLE]


def daily_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run for the latest extraction day over the existing gold fact."""
    return jobs.daily_batch_refresh(
        spark,
        tables.bronze(spark, tables_dir),
        _lake(spark, "daily"),
        existing_fact=tables.gold_fact(spark, tables_dir),
    )


def touched_months_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing gold fact with every month that the latest extraction day touches rebuilt from all days."""
    return jobs.touched_months_rebuild(
        spark,
        tables.bronze(spark, tables_dir),
        _lake(spark, "months"),
        existing_fact=tables.gold_fact(spark, tables_dir),
    )


def fact_version_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing fact, the fact after the daily run, and the fact rolled back to where it was: rows, paid
    total and last load of each month in the three stored versions."""
    lake = _lake(spark, "versions")
    jobs.daily_batch_refresh(spark, tables.bronze(spark, tables_dir), lake, existing_fact=tables.gold_fact(spark, tables_dir))
    jobs.restore_fact(spark, lake, version=1)
    return jobs.fact_versions(spark, lake)


def gold_full_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fact that also covers subordinate agency, function, subfunction, programme, action and economic
    category, with a dimension for each (written, published)."""
    return wide_gold.write_full_dictionary(spark, spread_thin_input(tables.bronze(spark, tables_dir)), _lake(spark, "dictionary"))


def gold_repaired_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with missing agency, entity and unit codes filled in from their names (written, published)."""
    return jobs.write_fact_months(spark, wide_gold.repaired_fact(silver_all_days(spark, tables_dir), run_time()), _lake(spark, "repaired"))


def silver_without_reloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over all days in which each source file counts once, from its latest load (written, published)."""
    rows = latest_loads(spread_thin_input(tables.bronze(spark, tables_dir)))
    return jobs.write_silver(spark, to_silver(rows, run_time()), _lake(spark, "latest-loads"))


def silver_snapshot_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the earliest day, then overwritten by the latest day's silver
    without its carried-payables columns: old columns stay, as NULL."""
    bronze = tables.bronze(spark, tables_dir)
    now = run_time()
    first = to_silver(bronze_day(bronze, _first_day(bronze, last=False)), now)
    second = to_silver(bronze_day(bronze, _first_day(bronze, last=True)), now)
    second = second.drop(*[c for c in second.columns if c.startswith("vl_restos_a_pagar_")])
    lake = _lake(spark, "snapshot")
    return jobs.snapshot_replace(spark, first, second, lake.silver)


def _write_dimension(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    silver = silver_all_days(spark, tables_dir)
    lake = _lake(spark, table)
    if table == "dim_tempo":
        dim, key = time_dimension(silver), ["ano", "mes"]
    else:
        d = DIMENSION_BY_TABLE[table]
        dim, key = code_dimension(silver, d), [d.key]
        if dim is None:
            return silver.limit(0).select(F.lit(None).cast("int").alias(d.key), F.lit(None).cast("string").alias(d.label))
    lk.snapshot_overwrite(dim, lake.gold(table), sort_by=key)
    lk.publish(spark, GOLD_DB, table, lake.gold(table), lake.database_location(GOLD_DB))
    return lk.read_table(spark, lake.gold(table))


def dim_orgao(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency dimension from silver over all days, written sorted by id and published."""
    return _write_dimension(spark, tables_dir, "dim_orgao")


def dim_gestao(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Management entity dimension from silver over all days, written sorted by id and published."""
    return _write_dimension(spark, tables_dir, "dim_gestao")


def dim_unidade_gestora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managing unit dimension from silver over all days, written sorted by id and published."""
    return _write_dimension(spark, tables_dir, "dim_unidade_gestora")


def dim_unidade_orcamentaria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget unit dimension from silver over all days, written sorted by id and published."""
    return _write_dimension(spark, tables_dir, "dim_unidade_orcamentaria")


def dim_tempo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension (ano, mes, data_ref, semestre) from silver over all days, written and published."""
    return _write_dimension(spark, tables_dir, "dim_tempo")


def amount_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable amount texts, written to their own table beside silver."""
    bad = quality.amount_parse_quarantine(tables.bronze(spark, tables_dir))
    lake = _lake(spark, "quarantine")
    bad.write.mode("overwrite").parquet(lake.quarantine)
    lk.publish(spark, SILVER_DB, lk.QUARANTINE_TABLE, lake.quarantine, lake.database_location(SILVER_DB))
    return lk.read_table(spark, lake.quarantine)


def csv_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the accepted CSV files into a staging table (append); returns it."""
    rows = csv.staging_rows(tables.csv_lines(spark, tables_dir), run_time())
    lake = _lake(spark, "staging")
    path = f"{lake.root}/staging/stg_governo_gastos"
    rows.write.mode("append").parquet(path)
    return lk.read_table(spark, path)


def staging_to_bronze(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The CSV input area loaded into staging, then landed in bronze as one
    extraction day (today in the business time zone unless given); returns
    the landed rows with their day columns."""
    lake = _lake(spark, "landing")
    staging_path = f"{lake.root}/staging/stg_governo_gastos"
    ingestion.csv_to_staging(tables.csv_lines(spark, tables_dir), ingestion.append_parquet(staging_path), run_time())
    staged = lk.read_table(spark, staging_path)
    ingestion.staging_to_bronze(staged, lake.bronze, run_date)
    return read_landed(spark, lake.bronze, bronze_schema(staged.columns + list(BRONZE_DAY_COLUMNS)))


def csv_numeric_amount_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV files with the committed amount as a number: status, rows, unreadable amounts and total of each."""
    return ingestion.numeric_amount_load(tables.csv_lines(spark, tables_dir), f"{_lake(spark, 'amounts').root}/staging/stg_governo_gastos")


def csv_to_gold(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The whole first load: CSV files through staging, bronze and silver to the gold star; returns the fact.

    Today in the business time zone is the extraction day unless given."""
    lake = _lake(spark, "first-load")
    day = run_date or business_today()
    staging_path = f"{lake.root}/staging/stg_governo_gastos"
    ingestion.csv_to_staging(tables.csv_lines(spark, tables_dir), ingestion.append_parquet(staging_path), run_time())
    staged = lk.read_table(spark, staging_path)
    ingestion.staging_to_bronze(staged, lake.bronze, day)
    bronze = read_landed(spark, lake.bronze, bronze_schema(staged.columns + list(BRONZE_DAY_COLUMNS)))
    silver = jobs.bronze_to_silver(spark, bronze, lake, day)
    if silver is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return jobs.silver_to_gold(spark, silver, lake)[lk.FACT_TABLE]


# ---------------------------------------------------------------- rules and inputs


def column_name_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw header and its staging, normalised and silver names."""
    return quality.column_name_rules(tables.csv_lines(spark, tables_dir))


def csv_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every file: ``loaded`` (with its data line count), ``ignored`` or ``rejected`` (with the
    reason). Paths are relative to the input area's parent, e.g. ``entrada/202503_gastos.csv``."""
    return csv.file_report(tables.csv_lines(spark, tables_dir))


def parse_brl_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount text of bronze and the decimal silver gives it."""
    return quality.parse_brl_amounts(tables.bronze(spark, tables_dir))


def cast_code_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct code text of bronze and the integer code silver gives it."""
    return quality.cast_code_columns(tables.bronze(spark, tables_dir))


def period_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct period text and the (ano, mes) silver takes from it."""
    return quality.period_split(tables.bronze(spark, tables_dir))


def bronze_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files, loads and load-time range of each extraction day."""
    return quality.bronze_day_summary(tables.bronze(spark, tables_dir))


def code_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code texts that give no integer code, per column, with their row counts."""
    return quality.code_parse_failures(tables.bronze(spark, tables_dir))


def period_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period texts with no valid year and month (1..12), with row counts."""
    return quality.period_parse_failures(tables.bronze(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every silver column."""
    return quality.column_quality_profile(silver_all_days(spark, tables_dir))


def reload_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files loaded more than once (more than one distinct load time)."""
    return quality.reload_duplicate_files(tables.bronze(spark, tables_dir))


def duplicate_row_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file load and extraction day: how many row values repeat, and the extra rows they add. Rows are
    equal when every column is (NULL = NULL)."""
    return quality.duplicate_row_groups(tables.bronze(spark, tables_dir))


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings landed more than ``limite`` months after their period, counted per file load, extraction
    day and period."""
    return quality.late_postings(tables.bronze(spark, tables_dir))


def code_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with more than one distinct name, per dimension, names sorted."""
    return quality.code_name_conflicts(silver_all_days(spark, tables_dir))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact ids missing from their dimension, with rows and paid total."""
    gold = tables.gold_tables(spark, tables_dir)
    return quality.orphan_fact_keys(gold.pop(lk.FACT_TABLE), gold)


def unit_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked code: its group (the least code of its component in the code-name graph) and the number
    of codes in that group."""
    return resolve_units(unit_links(tables.bronze(spark, tables_dir)))


# ---------------------------------------------------------------- questions and answers


def gold_sql(spark: SparkSession, tables_dir: str, sql: str = SAMPLE_GOLD_SQL) -> DataFrame:
    """Run one checked read-only query and return its rows."""
    answers.register_gold_views(tables.gold_tables(spark, tables_dir))
    return answers.gold_sql(spark, sql)


def question_answer(spark: SparkSession, tables_dir: str, questions_sql: dict[str, str] | None = None) -> DataFrame:
    """The chat reply to each question (pergunta, resposta), each answered by
    running its read-only SQL over the gold tables."""
    answers.register_gold_views(tables.gold_tables(spark, tables_dir))
    out = None
    for question, sql in (questions_sql or SAMPLE_QUESTIONS).items():
        reply = answers.question_answer(spark, sql).select(F.lit(question).alias("pergunta"), "resposta")
        out = reply if out is None else out.unionByName(reply)
    return out


def default_row_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cap a result at ``n`` rows (100 by default); ``'all'`` or None keeps all."""
    return questions.default_row_limit(tables.gold_fact(spark, tables_dir))


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with each dimension's name, data_ref and semestre."""
    gold = tables.gold_tables(spark, tables_dir)
    return star_join_op(gold.pop(lk.FACT_TABLE), gold)


def total_paid_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the total paid in ``year`` (NULL when nothing matches)."""
    return questions.total_paid_in_year(tables.gold_fact(spark, tables_dir), DEFAULT_YEAR)


def top_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` agencies that paid most in ``year``, with posicao and a name."""
    return questions.top_agencies(
        tables.gold_fact(spark, tables_dir), tables.gold_dimension(spark, tables_dir, "dim_orgao"), DEFAULT_YEAR
    )


def month_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of one month ordered by every column (NULLs first), capped."""
    return questions.month_expenses(tables.gold_fact(spark, tables_dir), month=1)


def committed_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the total committed in ``month`` (of ``year`` when given)."""
    return questions.committed_in_month(tables.gold_fact(spark, tables_dir), month=11)


def format_brl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount of the fact rendered as Brazilian money text."""
    return quality.format_brl_values(tables.gold_fact(spark, tables_dir))


def row_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's rows as text lines, without the load timestamp."""
    return quality.fact_rows_as_text(tables.gold_fact(spark, tables_dir))


def query_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat replies for three results of the top-agencies question: two
    cells, one cell, and a year without data."""
    fact = tables.gold_fact(spark, tables_dir)
    dim = tables.gold_dimension(spark, tables_dir, "dim_orgao")
    top = questions.top_agencies(fact, dim, DEFAULT_YEAR)
    cases = {
        "dois": top.select("id_orgao", "total_pago"),
        "um": top.select("total_pago"),
        "vazio": questions.top_agencies(fact, dim, 1990),
    }
    out = None
    for name, result in cases.items():
        reply = answers.query_answer(result).select(F.lit(name).alias("caso"), "resposta")
        out = reply if out is None else out.unionByName(reply)
    return out


# ---------------------------------------------------------------- gold reports


def monthly_totals_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure's total and the row count per (ano, mes, id_orgao)."""
    return reports.monthly_totals_by_agency(tables.gold_fact(spark, tables_dir))


def execution_rates_by_agency_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed, verified and paid per (ano, id_orgao) and the two rates."""
    return reports.execution_rates_by_agency_year(tables.gold_fact(spark, tables_dir))


def year_over_year_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid per (id_orgao, ano) against the same agency's previous year."""
    return reports.year_over_year_by_agency(tables.gold_fact(spark, tables_dir))


def cumulative_paid_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid per month and its running total within (id_orgao, ano)."""
    return reports.cumulative_paid_by_month(tables.gold_fact(spark, tables_dir))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid per month against the same agency's previous calendar month."""
    return reports.month_over_month_change(tables.gold_fact(spark, tables_dir))


def semester_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed, verified, paid and rows per (ano, semestre)."""
    return reports.semester_totals(tables.gold_fact(spark, tables_dir))


def top_units_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` managing units that paid most inside each agency in ``year``."""
    return reports.top_units_per_agency(tables.gold_fact(spark, tables_dir), DEFAULT_YEAR)


def agency_share_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's paid total, the year's total and its share."""
    return reports.agency_share_of_year(tables.gold_fact(spark, tables_dir))


def monthly_pivot_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid per month as twelve columns m01..m12 plus the year's total."""
    return reports.monthly_pivot_by_agency(tables.gold_fact(spark, tables_dir))


def spending_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and rows over all eight grouping sets of (ano, id_orgao, id_gestao)."""
    return reports.spending_cube(tables.gold_fact(spark, tables_dir))


def carried_payables_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carried payables registered, cancelled (signed), paid and the balance."""
    return reports.carried_payables_balance(tables.gold_fact(spark, tables_dir))


def unpaid_verified_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified minus paid per (ano, id_unidade_gestora): the payment backlog."""
    return reports.unpaid_verified_by_unit(tables.gold_fact(spark, tables_dir))


def fact_month_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact month: rows, distinct load times, the last load and the paid total, to see which months
    were restated and when."""
    return reports.fact_month_freshness(tables.gold_fact(spark, tables_dir))


def posting_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings paying more than mean + ``sigmas`` sample deviations of their (id_orgao, ano) group."""
    return reports.posting_outliers(tables.gold_fact(spark, tables_dir))


def paid_forecast_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line trend of monthly paid totals and next month's forecast."""
    return reports.paid_forecast_by_agency(tables.gold_fact(spark, tables_dir))


def approx_distinct_units_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct managing units per agency, with the exact row count."""
    return approx.approx_distinct_units_by_agency(tables.gold_fact(spark, tables_dir))


def approx_paid_quantiles_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of paid amounts per agency."""
    return approx.approx_paid_quantiles_by_agency(tables.gold_fact(spark, tables_dir))


def approx_top_units_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managing units holding more than ``share`` of the rows with a unit."""
    return approx.approx_top_units_by_rows(tables.gold_fact(spark, tables_dir))


def audit_sample_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli sample: every row, repeated ones separately, kept with probability ``fraction``. Same seed
    and same input give the same rows."""
    return approx.audit_sample(tables.gold_fact(spark, tables_dir))


# ---------------------------------------------------------------- audits


def gold_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months and agencies in which the existing fact and bronze differ: lost, stale or doubled spending."""
    return audits.fact_differences(tables.gold_fact(spark, tables_dir), fact_rows(silver_all_days(spark, tables_dir)))


def code_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names that each code has carried, each with its first and last month."""
    return audits.code_name_history(silver_all_days(spark, tables_dir))


def first_digit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading digits of each agency's paid amounts against Benford's law."""
    return audits.first_digit_audit(tables.gold_fact(spark, tables_dir))


def repeated_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal payments by the same unit that recur within a month or in the next."""
    return audits.repeated_payments(tables.gold_fact(spark, tables_dir))


def expected_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What recent months will have paid once their late files are in."""
    return audits.expected_month_totals(tables.bronze(spark, tables_dir))


def unpaid_ageing_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified amounts of each managing unit that are still open, by the month they come from."""
    return audits.unpaid_ageing_by_unit(tables.gold_fact(spark, tables_dir))


# ---------------------------------------------------------------- silver reports


def spending_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed, verified, paid and rows per (ano, cd_funcao)."""
    return silver_reports.spending_by_function(silver_all_days(spark, tables_dir))


def spending_by_program_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed, paid and rows per (programme, action) code texts."""
    return silver_reports.spending_by_program_action(tables.bronze(spark, tables_dir))


def spending_by_subordinate_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed, verified, paid and rows per year, agency and subordinate agency: the level below the
    agency, which the gold fact leaves out."""
    return silver_reports.spending_by_subordinate_agency(silver_all_days(spark, tables_dir))


def economic_category_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid per (ano, agency) split into current (3) and capital (4) spending."""
    return silver_reports.economic_category_split(silver_all_days(spark, tables_dir))


def agency_hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and rows down agency -> subordinate agency -> managing unit, with subtotals (nivel 2, 1) and
    the grand total (nivel 0)."""
    return silver_reports.agency_hierarchy_rollup(silver_all_days(spark, tables_dir), DEFAULT_YEAR)


def top_actions_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` action codes with the largest paid totals in ``year``."""
    return silver_reports.top_actions_in_year(tables.bronze(spark, tables_dir), DEFAULT_YEAR)


def distinct_counts_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct managing units, budget units and programmes per agency."""
    return silver_reports.distinct_counts_by_agency(silver_all_days(spark, tables_dir))


def unit_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last period (ano*100+mes), active months and rows per unit."""
    return silver_reports.unit_activity_span(silver_all_days(spark, tables_dir))


def annulments_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative commitments per (ano, agency): how many and how much."""
    return silver_reports.annulments_by_agency(silver_all_days(spark, tables_dir))

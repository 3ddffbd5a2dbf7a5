"""Reference SQL (DuckDB) for the rule and data-quality reports over bronze,
and for the reports and dimensions built on silver."""

from __future__ import annotations

from erario.plans.duckdb_rules import (
    brl,
    code,
    code_text,
    money_sum,
    period_month,
    period_year,
    with_silver,
)
from erario.schema import BRONZE_AMOUNTS, BRONZE_CODES

B = "bronze_lancamentos"
DAY = "year, month, day"


def _union_texts(cols) -> str:
    return "\n  UNION ".join(f"SELECT {c} AS texto FROM {B}" for c in cols)


def _union_all_named(cols, extra: str = "") -> str:
    lead = f"{extra}, " if extra else ""
    return "\n  UNION ALL ".join(f"SELECT {lead}'{c}' AS coluna, {c} AS texto FROM {B}" for c in cols)


PARSE_BRL_AMOUNTS_SQL = f"""
WITH t AS (
  {_union_texts(BRONZE_AMOUNTS)}
)
SELECT texto, {brl('texto')} AS valor FROM t
"""

CAST_CODE_COLUMNS_SQL = f"""
WITH t AS (
  {_union_texts(BRONZE_CODES)}
)
SELECT texto, {code('texto')} AS codigo FROM t
"""

PERIOD_SPLIT_SQL = f"""
WITH t AS (SELECT DISTINCT ano_e_mes_do_lancamento AS texto FROM {B})
SELECT texto, {period_year('texto')} AS ano, {period_month('texto')} AS mes FROM t
"""

BRONZE_DAY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT {DAY}, count(*) AS linhas, count(DISTINCT source_file_name) AS arquivos,
    min(load_timestamp) AS primeira_carga, max(load_timestamp) AS ultima_carga
  FROM {B} GROUP BY {DAY}
), c AS (
  SELECT {DAY}, count(*) AS cargas FROM (SELECT DISTINCT {DAY}, source_file_name, load_timestamp FROM {B})
  GROUP BY {DAY}
)
SELECT d.year, d.month, d.day, d.linhas, d.arquivos, c.cargas, d.primeira_carga, d.ultima_carga
FROM d JOIN c ON d.year = c.year AND d.month = c.month AND d.day = c.day
"""

CODE_PARSE_FAILURES_SQL = f"""
WITH v AS (
  {_union_all_named(BRONZE_CODES)}
)
SELECT coluna, texto, count(*) AS linhas FROM v
WHERE trim(texto, ' ') <> '' AND {code('texto')} IS NULL
GROUP BY coluna, texto
"""

PERIOD_PARSE_FAILURES_SQL = f"""
WITH t AS (
  SELECT ano_e_mes_do_lancamento AS texto, count(*) AS linhas FROM {B} GROUP BY 1
), s AS (
  SELECT texto, {period_year('texto')} AS ano, {period_month('texto')} AS mes, linhas FROM t
)
SELECT texto, ano, mes, linhas FROM s
WHERE ano IS NULL OR mes IS NULL OR mes NOT BETWEEN 1 AND 12
"""

AMOUNT_PARSE_QUARANTINE_SQL = f"""
WITH v AS (
  {_union_all_named(BRONZE_AMOUNTS, 'source_file_name, load_timestamp, year, month, day')}
)
SELECT source_file_name, load_timestamp, year, month, day, coluna, texto FROM v
WHERE trim(texto, ' ') <> '' AND {brl('texto')} IS NULL
"""

RELOAD_DUPLICATE_FILES_SQL = f"""
SELECT source_file_name AS arquivo, count(DISTINCT load_timestamp) AS cargas, count(*) AS linhas,
  min(load_timestamp) AS primeira_carga, max(load_timestamp) AS ultima_carga
FROM {B} GROUP BY source_file_name HAVING count(DISTINCT load_timestamp) > 1
"""

DUPLICATE_ROW_GROUPS_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM {B} GROUP BY ALL HAVING count(*) > 1)
SELECT source_file_name, load_timestamp, {DAY}, count(*) AS grupos, sum(n - 1) AS linhas_extras
FROM g GROUP BY source_file_name, load_timestamp, {DAY}
"""

LATE_ROWS_SQL = f"""
WITH r AS (
  SELECT source_file_name, load_timestamp, {DAY},
    {period_year('ano_e_mes_do_lancamento')} AS ano, {period_month('ano_e_mes_do_lancamento')} AS mes
  FROM {B}
), l AS (
  SELECT *, CAST((TRY_CAST(year AS INTEGER) * 12 + TRY_CAST(month AS INTEGER)) - (ano * 12 + mes) AS INTEGER)
    AS atraso_meses
  FROM r WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
)
SELECT source_file_name, load_timestamp, {DAY}, ano, mes, atraso_meses FROM l WHERE atraso_meses > 3
"""

LATE_POSTINGS_SQL = f"""
SELECT source_file_name, load_timestamp, {DAY}, ano, mes, atraso_meses, count(*) AS linhas
FROM ({LATE_ROWS_SQL})
GROUP BY source_file_name, load_timestamp, {DAY}, ano, mes, atraso_meses
"""

SPENDING_BY_PROGRAM_ACTION_SQL = f"""
SELECT {code_text('codigo_programa_orcamentario')} AS codigo_programa, {code_text('codigo_acao')} AS codigo_acao,
  {money_sum(brl('valor_empenhado_r'))} AS total_empenhado,
  {money_sum(brl('valor_pago_r'))} AS total_pago,
  count(*) AS linhas
FROM {B} GROUP BY 1, 2
"""

TOP_ACTIONS_IN_YEAR_SQL = f"""
WITH t AS (
  SELECT {code_text('codigo_acao')} AS codigo_acao, {money_sum(brl('valor_pago_r'))} AS total_pago
  FROM {B}
  WHERE {period_year('ano_e_mes_do_lancamento')} = 2025 AND {code_text('codigo_acao')} IS NOT NULL
  GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY total_pago IS NULL, total_pago DESC, codigo_acao) AS posicao FROM t
)
SELECT CAST(posicao AS INTEGER) AS posicao, codigo_acao, total_pago FROM r WHERE posicao <= 20
"""

SPENDING_BY_FUNCTION_SQL = with_silver(f"""
SELECT ano, cd_funcao, {money_sum('vl_empenhado_r')} AS total_empenhado,
  {money_sum('vl_liquidado_r')} AS total_liquidado, {money_sum('vl_pago_r')} AS total_pago, count(*) AS linhas
FROM silver GROUP BY ano, cd_funcao
""")

SPENDING_BY_SUBORDINATE_AGENCY_SQL = with_silver(f"""
SELECT ano, cd_orgao_superior, cd_orgao_subordinado, {money_sum('vl_empenhado_r')} AS total_empenhado,
  {money_sum('vl_liquidado_r')} AS total_liquidado, {money_sum('vl_pago_r')} AS total_pago, count(*) AS linhas
FROM silver GROUP BY ano, cd_orgao_superior, cd_orgao_subordinado
""")

ECONOMIC_CATEGORY_SPLIT_SQL = with_silver(f"""
SELECT ano, cd_orgao_superior,
  {money_sum('CASE WHEN cd_categoria_economica = 3 THEN vl_pago_r END')} AS pago_corrente,
  {money_sum('CASE WHEN cd_categoria_economica = 4 THEN vl_pago_r END')} AS pago_capital
FROM silver WHERE cd_categoria_economica IN (3, 4) GROUP BY ano, cd_orgao_superior
""")

AGENCY_HIERARCHY_ROLLUP_SQL = with_silver(f"""
SELECT CAST(3 - (GROUPING(cd_orgao_superior) + GROUPING(cd_orgao_subordinado) + GROUPING(cd_unidade_gestora))
    AS INTEGER) AS nivel,
  cd_orgao_superior, cd_orgao_subordinado, cd_unidade_gestora,
  {money_sum('vl_pago_r')} AS total_pago, count(*) AS linhas
FROM silver WHERE ano = 2025
GROUP BY ROLLUP (cd_orgao_superior, cd_orgao_subordinado, cd_unidade_gestora)
""")

DISTINCT_COUNTS_BY_AGENCY_SQL = with_silver("""
SELECT cd_orgao_superior, count(DISTINCT cd_unidade_gestora) AS unidades_gestoras,
  count(DISTINCT cd_unidade_orcamentaria) AS unidades_orcamentarias,
  count(DISTINCT cd_programa_orcamentario) AS programas, count(*) AS linhas
FROM silver GROUP BY cd_orgao_superior
""")

UNIT_ACTIVITY_SPAN_SQL = with_silver("""
SELECT cd_unidade_gestora, min(ano * 100 + mes) AS primeiro_periodo, max(ano * 100 + mes) AS ultimo_periodo,
  count(DISTINCT ano * 100 + mes) AS meses_ativos, count(*) AS linhas
FROM silver WHERE cd_unidade_gestora IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
GROUP BY cd_unidade_gestora
""")

ANNULMENTS_BY_AGENCY_SQL = with_silver(f"""
SELECT ano, cd_orgao_superior, count(*) AS linhas, {money_sum('vl_empenhado_r')} AS total_anulado
FROM silver WHERE vl_empenhado_r < 0 GROUP BY ano, cd_orgao_superior
""")

# The summary that the stream over bronze days keeps current.
STREAM_BRONZE_DAY_SUMMARY_SQL = """
SELECT year, month, day, count(*) AS linhas, count(DISTINCT source_file_name) AS arquivos,
  count(DISTINCT (source_file_name, load_timestamp)) AS cargas
FROM bronze_lancamentos GROUP BY year, month, day
"""

CODE_NAME_CONFLICTS_SQL = with_silver(
    """
SELECT dimensao, codigo, count(*) AS quantidade, list(nome ORDER BY nome) AS nomes
FROM p WHERE codigo IS NOT NULL AND nome IS NOT NULL
GROUP BY dimensao, codigo HAVING count(*) > 1
""",
    more_ctes="""p AS (
  SELECT DISTINCT 'orgao' AS dimensao, cd_orgao_superior AS codigo, nm_orgao_superior AS nome FROM silver
  UNION SELECT 'gestao', cd_gestao, nm_gestao FROM silver
  UNION SELECT 'unidade_gestora', cd_unidade_gestora, nm_unidade_gestora FROM silver
  UNION SELECT 'unidade_orcamentaria', cd_unidade_orcamentaria, nm_unidade_orcamentaria FROM silver
)""",
)

_PROFILE_COLUMNS = (
    "ano_e_mes_do_lancamento cd_orgao_superior nm_orgao_superior cd_orgao_subordinado nm_orgao_subordinado "
    "cd_unidade_gestora nm_unidade_gestora cd_gestao nm_gestao cd_unidade_orcamentaria nm_unidade_orcamentaria "
    "cd_funcao nm_funcao cd_subfuncao nm_subfuncao cd_programa_orcamentario nm_programa_orcamentario cd_acao "
    "nm_acao cd_categoria_economica nm_categoria_economica vl_empenhado_r vl_liquidado_r vl_pago_r "
    "vl_restos_a_pagar_inscritos_r vl_restos_a_pagar_cancelado_r vl_restos_a_pagar_pagos_r load_timestamp "
    "source_file_name ano mes"
).split()

COLUMN_QUALITY_PROFILE_SQL = with_silver(
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS coluna, count(*) AS linhas, count(*) - count({c}) AS nulos, count(DISTINCT {c}) AS distintos "
        "FROM silver"
        for c in _PROFILE_COLUMNS
    )
)


def _dimension_sql(code_col: str, name_col: str, key: str, label: str) -> str:
    return with_silver(f"SELECT DISTINCT {code_col} AS {key}, {name_col} AS {label} FROM silver")


DIM_ORGAO_SQL = _dimension_sql("cd_orgao_superior", "nm_orgao_superior", "id_orgao", "nome_orgao")
DIM_GESTAO_SQL = _dimension_sql("cd_gestao", "nm_gestao", "id_gestao", "nome_gestao")
DIM_UNIDADE_GESTORA_SQL = _dimension_sql(
    "cd_unidade_gestora", "nm_unidade_gestora", "id_unidade_gestora", "nome_unidade_gestora"
)
DIM_UNIDADE_ORCAMENTARIA_SQL = _dimension_sql(
    "cd_unidade_orcamentaria", "nm_unidade_orcamentaria", "id_unidade_orcamentaria", "nome_unidade_orcamentaria"
)
DIM_TEMPO_SQL = with_silver("""
SELECT DISTINCT ano, mes, CASE WHEN ano BETWEEN 1 AND 9999 THEN make_date(ano, 1, 1) END AS data_ref,
  CASE WHEN mes > 6 THEN 2 WHEN mes <= 6 THEN 1 END AS semestre
FROM silver
""")

STREAM_MONTHLY_TOTALS_SQL = with_silver(f"""
SELECT ano, mes, cd_orgao_superior, {money_sum('vl_empenhado_r')} AS total_empenhado,
  {money_sum('vl_pago_r')} AS total_pago, count(*) AS linhas
FROM silver GROUP BY ano, mes, cd_orgao_superior
""")

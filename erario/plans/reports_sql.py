"""Reference SQL (DuckDB) for the gold questions and reports.

Each constant states what the same-named query returns, over the tables
registered as views under their given names. Tests run them in DuckDB and
compare with the Spark results.
"""

from __future__ import annotations

from erario.plans.duckdb_rules import money_sum

FACT = "gold_fato_gastos"
FACT_COLS = (
    "ano, mes, id_orgao, id_gestao, id_unidade_gestora, id_unidade_orcamentaria, vl_empenhado_r, "
    "vl_liquidado_r, vl_pago_r, vl_restos_a_pagar_inscritos_r, vl_restos_a_pagar_cancelado_r, "
    "vl_restos_a_pagar_pagos_r, dt_carga"
)

TOTAL_PAID_IN_YEAR_SQL = f"SELECT {money_sum('vl_pago_r')} AS total_pago FROM {FACT} WHERE ano = 2025"

COMMITTED_IN_MONTH_SQL = f"SELECT {money_sum('vl_empenhado_r')} AS total_empenhado FROM {FACT} WHERE mes = 11"

TOP_AGENCIES_SQL = f"""
WITH t AS (
  SELECT id_orgao, {money_sum('vl_pago_r')} AS total_pago FROM {FACT} WHERE ano = 2025 GROUP BY id_orgao
), r AS (
  SELECT *, row_number() OVER (ORDER BY id_orgao IS NULL, total_pago IS NULL, total_pago DESC, id_orgao) AS posicao
  FROM t
), n AS (
  SELECT id_orgao, max(nome_orgao) AS nome_orgao FROM gold_dim_orgao WHERE id_orgao IS NOT NULL GROUP BY id_orgao
)
SELECT CAST(r.posicao AS INTEGER) AS posicao, r.id_orgao, n.nome_orgao, r.total_pago
FROM r LEFT JOIN n ON r.id_orgao = n.id_orgao
WHERE r.posicao <= 10
ORDER BY r.posicao
"""

MONTH_EXPENSES_SQL = f"""
SELECT {FACT_COLS} FROM {FACT} WHERE mes = 1
ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in FACT_COLS.split(','))}
LIMIT 100
"""

MONTHLY_TOTALS_BY_AGENCY_SQL = f"""
SELECT ano, mes, id_orgao,
  {money_sum('vl_empenhado_r')} AS total_empenhado,
  {money_sum('vl_liquidado_r')} AS total_liquidado,
  {money_sum('vl_pago_r')} AS total_pago,
  {money_sum('vl_restos_a_pagar_inscritos_r')} AS total_rp_inscritos,
  {money_sum('vl_restos_a_pagar_cancelado_r')} AS total_rp_cancelado,
  {money_sum('vl_restos_a_pagar_pagos_r')} AS total_rp_pagos,
  count(*) AS linhas
FROM {FACT} GROUP BY ano, mes, id_orgao
"""

EXECUTION_RATES_BY_AGENCY_YEAR_SQL = f"""
WITH s AS (
  SELECT ano, id_orgao,
    {money_sum('vl_empenhado_r')} AS total_empenhado,
    {money_sum('vl_liquidado_r')} AS total_liquidado,
    {money_sum('vl_pago_r')} AS total_pago
  FROM {FACT} GROUP BY ano, id_orgao
)
SELECT ano, id_orgao, total_empenhado, total_liquidado, total_pago,
  CASE WHEN total_empenhado <> 0 THEN CAST(total_liquidado AS DOUBLE) / CAST(total_empenhado AS DOUBLE) END
    AS taxa_liquidacao,
  CASE WHEN total_empenhado <> 0 THEN CAST(total_pago AS DOUBLE) / CAST(total_empenhado AS DOUBLE) END
    AS taxa_pagamento
FROM s
"""

YEAR_OVER_YEAR_BY_AGENCY_SQL = f"""
WITH y AS (
  SELECT id_orgao, ano, {money_sum('vl_pago_r')} AS total_pago FROM {FACT} WHERE ano IS NOT NULL GROUP BY id_orgao, ano
)
SELECT a.id_orgao, a.ano, a.total_pago, b.total_pago AS total_pago_anterior,
  CASE WHEN b.total_pago <> 0
    THEN CAST(a.total_pago - b.total_pago AS DOUBLE) / CAST(b.total_pago AS DOUBLE) END AS variacao
FROM y a LEFT JOIN y b ON a.id_orgao IS NOT DISTINCT FROM b.id_orgao AND b.ano = a.ano - 1
"""

CUMULATIVE_PAID_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT id_orgao, ano, mes, {money_sum('vl_pago_r')} AS pago_mes
  FROM {FACT} WHERE ano IS NOT NULL AND mes IS NOT NULL GROUP BY id_orgao, ano, mes
)
SELECT id_orgao, ano, mes, pago_mes,
  CAST(sum(pago_mes) OVER (PARTITION BY id_orgao, ano ORDER BY mes
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS pago_acumulado
FROM m
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS (
  SELECT id_orgao, ano, mes, {money_sum('vl_pago_r')} AS pago_mes, ano * 12 + mes - 1 AS t
  FROM {FACT} WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12 GROUP BY id_orgao, ano, mes
)
SELECT a.id_orgao, a.ano, a.mes, a.pago_mes, b.pago_mes AS pago_mes_anterior,
  CAST(a.pago_mes - b.pago_mes AS DECIMAL(29,2)) AS diferenca
FROM m a LEFT JOIN m b ON a.id_orgao IS NOT DISTINCT FROM b.id_orgao AND b.t = a.t - 1
"""

SEMESTER_TOTALS_SQL = f"""
SELECT ano, CASE WHEN mes > 6 THEN 2 WHEN mes <= 6 THEN 1 END AS semestre,
  {money_sum('vl_empenhado_r')} AS total_empenhado,
  {money_sum('vl_liquidado_r')} AS total_liquidado,
  {money_sum('vl_pago_r')} AS total_pago,
  count(*) AS linhas
FROM {FACT} GROUP BY 1, 2
"""

TOP_UNITS_PER_AGENCY_SQL = f"""
WITH u AS (
  SELECT id_orgao, id_unidade_gestora, {money_sum('vl_pago_r')} AS total_pago
  FROM {FACT} WHERE ano = 2025 AND id_orgao IS NOT NULL GROUP BY id_orgao, id_unidade_gestora
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id_orgao ORDER BY id_unidade_gestora IS NULL, total_pago IS NULL,
    total_pago DESC, id_unidade_gestora) AS posicao
  FROM u
)
SELECT id_orgao, CAST(posicao AS INTEGER) AS posicao, id_unidade_gestora, total_pago FROM r WHERE posicao <= 5
"""

AGENCY_SHARE_OF_YEAR_SQL = f"""
WITH a AS (
  SELECT ano, id_orgao, {money_sum('vl_pago_r')} AS total_pago FROM {FACT} WHERE ano IS NOT NULL GROUP BY ano, id_orgao
), y AS (
  SELECT ano, {money_sum('vl_pago_r')} AS total_ano FROM {FACT} WHERE ano IS NOT NULL GROUP BY ano
)
SELECT a.ano, a.id_orgao, a.total_pago, y.total_ano,
  CASE WHEN y.total_ano <> 0 THEN CAST(a.total_pago AS DOUBLE) / CAST(y.total_ano AS DOUBLE) END AS participacao
FROM a JOIN y ON a.ano = y.ano
"""

MONTHLY_PIVOT_BY_AGENCY_SQL = f"""
SELECT id_orgao, ano,
  {', '.join(f"{money_sum(f'CASE WHEN mes = {m} THEN vl_pago_r END')} AS m{m:02d}" for m in range(1, 13))},
  {money_sum('vl_pago_r')} AS total_ano
FROM {FACT} WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
GROUP BY id_orgao, ano
"""

SPENDING_CUBE_SQL = f"""
SELECT ano, id_orgao, id_gestao, CAST(GROUPING(ano, id_orgao, id_gestao) AS INTEGER) AS nivel,
  {money_sum('vl_pago_r')} AS total_pago, count(*) AS linhas
FROM {FACT} GROUP BY CUBE (ano, id_orgao, id_gestao)
"""

CARRIED_PAYABLES_BALANCE_SQL = f"""
WITH s AS (
  SELECT ano, id_orgao,
    {money_sum('vl_restos_a_pagar_inscritos_r')} AS rp_inscritos,
    {money_sum('vl_restos_a_pagar_cancelado_r')} AS rp_cancelado,
    {money_sum('vl_restos_a_pagar_pagos_r')} AS rp_pagos
  FROM {FACT} GROUP BY ano, id_orgao
)
SELECT ano, id_orgao, rp_inscritos, rp_cancelado, rp_pagos,
  CASE WHEN rp_inscritos IS NULL AND rp_cancelado IS NULL AND rp_pagos IS NULL THEN NULL
    ELSE CAST(coalesce(rp_inscritos, 0) + coalesce(rp_cancelado, 0) - coalesce(rp_pagos, 0) AS DECIMAL(30,2))
  END AS saldo
FROM s
"""

UNPAID_VERIFIED_BY_UNIT_SQL = f"""
WITH s AS (
  SELECT ano, id_unidade_gestora,
    {money_sum('vl_liquidado_r')} AS total_liquidado, {money_sum('vl_pago_r')} AS total_pago
  FROM {FACT} GROUP BY ano, id_unidade_gestora
)
SELECT ano, id_unidade_gestora, total_liquidado, total_pago,
  CASE WHEN total_liquidado IS NULL AND total_pago IS NULL THEN NULL
    ELSE CAST(coalesce(total_liquidado, 0) - coalesce(total_pago, 0) AS DECIMAL(29,2)) END AS a_pagar
FROM s
"""

POSTING_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT * FROM {FACT} WHERE id_orgao IS NOT NULL AND ano IS NOT NULL AND vl_pago_r IS NOT NULL
), s AS (
  SELECT id_orgao, ano, avg(CAST(vl_pago_r AS DOUBLE)) AS media, stddev_samp(CAST(vl_pago_r AS DOUBLE)) AS desvio
  FROM r GROUP BY id_orgao, ano
)
SELECT {', '.join('r.' + c.strip() for c in FACT_COLS.split(','))}, s.media, s.desvio
FROM r JOIN s ON r.id_orgao = s.id_orgao AND r.ano = s.ano
WHERE s.desvio IS NOT NULL AND CAST(r.vl_pago_r AS DOUBLE) > s.media + 3 * s.desvio
"""

ORPHAN_FACT_KEYS_SQL = f"""
WITH k AS (
  SELECT 'orgao' AS dimensao, id_orgao AS id, vl_pago_r FROM {FACT}
  UNION ALL SELECT 'gestao', id_gestao, vl_pago_r FROM {FACT}
  UNION ALL SELECT 'unidade_gestora', id_unidade_gestora, vl_pago_r FROM {FACT}
  UNION ALL SELECT 'unidade_orcamentaria', id_unidade_orcamentaria, vl_pago_r FROM {FACT}
), d AS (
  SELECT 'orgao' AS dimensao, id_orgao AS id FROM gold_dim_orgao
  UNION SELECT 'gestao', id_gestao FROM gold_dim_gestao
  UNION SELECT 'unidade_gestora', id_unidade_gestora FROM gold_dim_unidade_gestora
  UNION SELECT 'unidade_orcamentaria', id_unidade_orcamentaria FROM gold_dim_unidade_orcamentaria
)
SELECT k.dimensao, k.id, count(*) AS linhas, {money_sum('k.vl_pago_r')} AS total_pago
FROM k
WHERE k.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.dimensao = k.dimensao AND d.id = k.id)
GROUP BY k.dimensao, k.id
"""

PAID_FORECAST_BY_AGENCY_SQL = f"""
WITH r AS (
  SELECT id_orgao, (ano - 2023) * 12 + mes - 1 AS t, vl_pago_r FROM {FACT}
  WHERE id_orgao IS NOT NULL AND ano BETWEEN 2023 AND 2025 AND mes BETWEEN 1 AND 12
), agencies AS (SELECT DISTINCT id_orgao FROM r),
grid AS (SELECT a.id_orgao, g.t FROM agencies a, range(0, 36) g(t)),
m AS (
  SELECT g.id_orgao, g.t, coalesce(sum(r.vl_pago_r), 0) AS y
  FROM grid g LEFT JOIN r ON r.id_orgao = g.id_orgao AND r.t = g.t
  GROUP BY g.id_orgao, g.t
)
SELECT id_orgao,
  regr_intercept(CAST(y AS DOUBLE), CAST(t AS DOUBLE)) AS intercepto,
  regr_slope(CAST(y AS DOUBLE), CAST(t AS DOUBLE)) AS inclinacao,
  regr_intercept(CAST(y AS DOUBLE), CAST(t AS DOUBLE)) + 36 * regr_slope(CAST(y AS DOUBLE), CAST(t AS DOUBLE))
    AS previsao
FROM m GROUP BY id_orgao
"""

STAR_JOIN_SQL = f"""
WITH o AS (SELECT id_orgao, max(nome_orgao) AS nome_orgao FROM gold_dim_orgao GROUP BY id_orgao),
g AS (SELECT id_gestao, max(nome_gestao) AS nome_gestao FROM gold_dim_gestao GROUP BY id_gestao),
u AS (SELECT id_unidade_gestora, max(nome_unidade_gestora) AS nome_unidade_gestora
      FROM gold_dim_unidade_gestora GROUP BY id_unidade_gestora),
b AS (SELECT id_unidade_orcamentaria, max(nome_unidade_orcamentaria) AS nome_unidade_orcamentaria
      FROM gold_dim_unidade_orcamentaria GROUP BY id_unidade_orcamentaria)
SELECT {', '.join('f.' + c.strip() for c in FACT_COLS.split(','))},
  o.nome_orgao, g.nome_gestao, u.nome_unidade_gestora, b.nome_unidade_orcamentaria,
  CASE WHEN f.ano BETWEEN 1 AND 9999 THEN make_date(f.ano, 1, 1) END AS data_ref,
  CASE WHEN f.mes > 6 THEN 2 ELSE 1 END AS semestre
FROM {FACT} f
JOIN o ON f.id_orgao = o.id_orgao
JOIN g ON f.id_gestao = g.id_gestao
JOIN u ON f.id_unidade_gestora = u.id_unidade_gestora
JOIN b ON f.id_unidade_orcamentaria = b.id_unidade_orcamentaria
WHERE f.ano IS NOT NULL AND f.mes IS NOT NULL
"""

FORMAT_BRL_SQL = f"""
WITH v AS (
  SELECT vl_empenhado_r AS valor FROM {FACT}
  UNION SELECT vl_liquidado_r FROM {FACT}
  UNION SELECT vl_pago_r FROM {FACT}
  UNION SELECT vl_restos_a_pagar_inscritos_r FROM {FACT}
  UNION SELECT vl_restos_a_pagar_cancelado_r FROM {FACT}
  UNION SELECT vl_restos_a_pagar_pagos_r FROM {FACT}
)
SELECT valor,
  CASE WHEN valor IS NOT NULL THEN
    'R$ ' || CASE WHEN valor < 0 THEN '-' ELSE '' END
    || replace(format('{{:,}}', CAST(trunc(abs(valor)) AS HUGEINT)), ',', '.')
    || ',' || lpad(CAST(CAST(abs(valor) * 100 AS HUGEINT) % 100 AS VARCHAR), 2, '0')
  END AS texto
FROM v
"""

ROW_TO_TEXT_SQL = f"""
SELECT concat_ws(' | ', {', '.join(f"coalesce(CAST({c.strip()} AS VARCHAR), '')" for c in FACT_COLS.split(',')[:-1])})
  AS texto
FROM {FACT}
"""

FACT_MONTH_FRESHNESS_SQL = f"""
SELECT ano, mes, count(*) AS linhas, count(DISTINCT dt_carga) AS cargas, max(dt_carga) AS ultima_carga,
  {money_sum('vl_pago_r')} AS total_pago
FROM {FACT} GROUP BY ano, mes
"""


def _top_agencies_of(year: int) -> str:
    return f"""
  SELECT row_number() OVER (ORDER BY id_orgao IS NULL, total_pago IS NULL, total_pago DESC, id_orgao) AS posicao,
    id_orgao, total_pago
  FROM (SELECT id_orgao, {money_sum('vl_pago_r')} AS total_pago FROM {FACT} WHERE ano = {year} GROUP BY id_orgao)
"""


def _money_text(v: str) -> str:
    """'R$ ', sign, integer part grouped by '.', ',' and two decimals."""
    return (
        f"'R$ ' || CASE WHEN {v} < 0 THEN '-' ELSE '' END"
        f" || replace(format('{{:,}}', CAST(trunc(abs({v})) AS HUGEINT)), ',', '.')"
        f" || ',' || lpad(CAST(CAST(abs({v}) * 100 AS HUGEINT) % 100 AS VARCHAR), 2, '0')"
    )


# The chat replies for the first row of three results of the top-agencies
# question: two cells (never a number), one cell (money), and no rows.
QUERY_ANSWER_SQL = f"""
WITH top AS ({_top_agencies_of(2025)}), empty AS ({_top_agencies_of(1990)}),
first AS (SELECT * FROM top WHERE posicao = 1)
SELECT 'dois' AS caso,
  CASE WHEN (SELECT count(*) FROM first) = 0 THEN 'ℹ️ A consulta não retornou dados'
    ELSE '✅ Resultado encontrado: ' || (SELECT coalesce(CAST(id_orgao AS VARCHAR), '') || ' | '
      || coalesce(CAST(total_pago AS VARCHAR), '') FROM first) END AS resposta
UNION ALL
SELECT 'um',
  CASE WHEN (SELECT count(*) FROM first) = 0 THEN 'ℹ️ A consulta não retornou dados'
    ELSE '✅ Resultado encontrado: ' || (SELECT CASE WHEN total_pago IS NULL THEN '' ELSE {_money_text('total_pago')} END
      FROM first) END
UNION ALL
SELECT 'vazio',
  CASE WHEN (SELECT count(*) FROM empty) = 0 THEN 'ℹ️ A consulta não retornou dados'
    ELSE '✅ Resultado encontrado: ' || (SELECT coalesce(CAST(id_orgao AS VARCHAR), '') || ' | '
      || coalesce(CAST(total_pago AS VARCHAR), '') FROM empty WHERE posicao = 1) END
"""

# The sample ad hoc query over gold: paid and rows per year and agency, with one name per agency.
PAID_BY_YEAR_AND_AGENCY_SQL = f"""
SELECT f.ano, f.id_orgao, d.nome_orgao, sum(f.vl_pago_r) AS total_pago, count(*) AS linhas
FROM {FACT} f
LEFT JOIN (SELECT id_orgao, max(nome_orgao) AS nome_orgao FROM gold_dim_orgao GROUP BY id_orgao) d
  ON f.id_orgao = d.id_orgao
GROUP BY f.ano, f.id_orgao, d.nome_orgao
"""

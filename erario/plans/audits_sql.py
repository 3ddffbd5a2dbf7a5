"""Reference SQL of the spending audits (see :mod:`erario.oracle`)."""

from __future__ import annotations

from erario.plans.duckdb_rules import money_sum, with_silver

GOLD_BRONZE_RECONCILIATION_SQL = with_silver(
    """
SELECT coalesce(g.ano, b.ano) AS ano, coalesce(g.mes, b.mes) AS mes, coalesce(g.id_orgao, b.id_orgao) AS id_orgao,
  coalesce(g.n, 0) AS linhas_gold, coalesce(b.n, 0) AS linhas_bronze,
  CAST(coalesce(g.e, 0) - coalesce(b.e, 0) AS DECIMAL(28,2)) AS dif_empenhado,
  CAST(coalesce(g.l, 0) - coalesce(b.l, 0) AS DECIMAL(28,2)) AS dif_liquidado,
  CAST(coalesce(g.p, 0) - coalesce(b.p, 0) AS DECIMAL(28,2)) AS dif_pago
FROM g FULL JOIN b ON g.ano IS NOT DISTINCT FROM b.ano AND g.mes IS NOT DISTINCT FROM b.mes AND g.id_orgao IS NOT DISTINCT FROM b.id_orgao
WHERE coalesce(g.n, 0) <> coalesce(b.n, 0) OR coalesce(g.e, 0) <> coalesce(b.e, 0)
  OR coalesce(g.l, 0) <> coalesce(b.l, 0) OR coalesce(g.p, 0) <> coalesce(b.p, 0)
""",
    more_ctes="""g AS (
  SELECT ano, mes, id_orgao, count(*) AS n, sum(vl_empenhado_r) AS e, sum(vl_liquidado_r) AS l, sum(vl_pago_r) AS p
  FROM gold_fato_gastos GROUP BY ALL
), b AS (
  SELECT ano, mes, cd_orgao_superior AS id_orgao, count(*) AS n, sum(vl_empenhado_r) AS e, sum(vl_liquidado_r) AS l, sum(vl_pago_r) AS p
  FROM silver GROUP BY ALL
)""",
)

FIRST_DIGIT_AUDIT_SQL = """
WITH digits AS (
  SELECT id_orgao, CAST(regexp_extract(CAST(abs(vl_pago_r) AS VARCHAR), '[1-9]') AS INTEGER) AS digito
  FROM gold_fato_gastos WHERE id_orgao IS NOT NULL AND vl_pago_r <> 0
), grid AS (
  SELECT o.id_orgao, CAST(d.digito AS INTEGER) AS digito, count(x.digito) AS linhas
  FROM (SELECT DISTINCT id_orgao FROM digits) o CROSS JOIN range(1, 10) AS d(digito)
  LEFT JOIN digits x ON x.id_orgao = o.id_orgao AND x.digito = d.digito GROUP BY ALL
), shares AS (
  SELECT id_orgao, digito, linhas, linhas / sum(linhas) OVER (PARTITION BY id_orgao) AS observado, log10(1 + 1 / digito) AS esperado FROM grid
)
SELECT *, avg(abs(observado - esperado)) OVER (PARTITION BY id_orgao) AS desvio_medio FROM shares
"""

REPEATED_PAYMENTS_SQL = """
WITH paid AS (
  SELECT id_orgao, id_gestao, id_unidade_gestora, id_unidade_orcamentaria, vl_pago_r AS valor, ano * 100 + mes AS periodo, ano * 12 + mes AS m
  FROM gold_fato_gastos
  WHERE vl_pago_r > 0 AND id_orgao IS NOT NULL AND id_gestao IS NOT NULL AND id_unidade_gestora IS NOT NULL
    AND id_unidade_orcamentaria IS NOT NULL AND ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
), marked AS (
  SELECT *, m - lag(m, 1, -9) OVER (PARTITION BY id_orgao, id_gestao, id_unidade_gestora, id_unidade_orcamentaria, valor ORDER BY m) > 1 AS starts FROM paid
), series AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY id_orgao, id_gestao, id_unidade_gestora, id_unidade_orcamentaria, valor ORDER BY m ROWS UNBOUNDED PRECEDING) AS serie FROM marked
)
SELECT id_orgao, id_gestao, id_unidade_gestora, id_unidade_orcamentaria, valor, min(periodo) AS primeiro_periodo, max(periodo) AS ultimo_periodo,
  count(*) AS pagamentos, count(DISTINCT periodo) AS meses
FROM series GROUP BY id_orgao, id_gestao, id_unidade_gestora, id_unidade_orcamentaria, valor, serie HAVING count(*) > 1
"""

UNPAID_AGEING_BY_UNIT_SQL = f"""
WITH monthly AS (
  SELECT id_unidade_gestora, ano, mes, coalesce({money_sum('vl_liquidado_r')}, 0) AS v, coalesce({money_sum('vl_pago_r')}, 0) AS p
  FROM gold_fato_gastos WHERE id_unidade_gestora IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12 GROUP BY ALL
), owed AS (
  SELECT *, greatest(v, 0) + greatest(-p, 0) AS divida, greatest(p, 0) + greatest(-v, 0) AS quita FROM monthly
), open AS (
  SELECT o.id_unidade_gestora, o.ano, o.mes, o.divida,
    least(o.divida, (SELECT sum(x.divida) FROM owed x WHERE x.id_unidade_gestora = o.id_unidade_gestora AND x.ano = o.ano AND x.mes <= o.mes)
      - (SELECT sum(x.quita) FROM owed x WHERE x.id_unidade_gestora = o.id_unidade_gestora AND x.ano = o.ano)) AS em_aberto
  FROM owed o
)
SELECT id_unidade_gestora, ano, mes, CAST(divida AS DECIMAL(29,2)) AS divida, CAST(em_aberto AS DECIMAL(29,2)) AS em_aberto,
  (SELECT max(m.mes) FROM monthly m WHERE m.ano = open.ano) - mes AS idade_meses
FROM open WHERE em_aberto > 0
"""

CODE_NAME_HISTORY_SQL = with_silver(
    """
SELECT dimensao, codigo, nome, min(original) AS nome_original, min(periodo) AS primeiro_periodo, max(periodo) AS ultimo_periodo
FROM runs GROUP BY dimensao, codigo, trecho, nome
""",
    more_ctes="""pairs AS (
  SELECT 'orgao' AS dimensao, cd_orgao_superior AS codigo, nm_orgao_superior AS original, ano, mes FROM silver
  UNION ALL SELECT 'gestao', cd_gestao, nm_gestao, ano, mes FROM silver
  UNION ALL SELECT 'unidade_gestora', cd_unidade_gestora, nm_unidade_gestora, ano, mes FROM silver
  UNION ALL SELECT 'unidade_orcamentaria', cd_unidade_orcamentaria, nm_unidade_orcamentaria, ano, mes FROM silver
), named AS (
  SELECT dimensao, codigo, ano * 100 + mes AS periodo, original, trim(regexp_replace(strip_accents(lower(original)), '\\s+', ' ', 'g')) AS nome
  FROM pairs WHERE codigo >= 0 AND ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
), counted AS (
  SELECT dimensao, codigo, periodo, nome, min(original) AS original, count(*) AS n FROM named
  WHERE nome NOT IN ('', 'sem informacao') GROUP BY ALL
), monthly AS (
  SELECT *, row_number() OVER (PARTITION BY dimensao, codigo, periodo ORDER BY n DESC, nome) AS place FROM counted
), marked AS (
  SELECT *, nome IS DISTINCT FROM lag(nome) OVER (PARTITION BY dimensao, codigo ORDER BY periodo) AS starts FROM monthly WHERE place = 1
), runs AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY dimensao, codigo ORDER BY periodo ROWS UNBOUNDED PRECEDING) AS trecho FROM marked
)""",
)

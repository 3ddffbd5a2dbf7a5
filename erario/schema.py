"""Fixed names and types of the expenditure data model.

The raw header texts below are the column titles of the government's monthly
expenditure CSV files; every other name in the lake is derived from them by
the naming rules in :mod:`erario.functions.names`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column titles of the expenditure CSV files, in their usual order.
RAW_HEADERS: tuple[str, ...] = (
    "Ano e mês do lançamento",
    "Código Órgão Superior",
    "Nome Órgão Superior",
    "Código Órgão Subordinado",
    "Nome Órgão Subordinado",
    "Código Unidade Gestora",
    "Nome Unidade Gestora",
    "Código Gestão",
    "Nome Gestão",
    "Código Unidade Orçamentária",
    "Nome Unidade Orçamentária",
    "Código Função",
    "Nome Função",
    "Código Subfunção",
    "Nome Subfunção",
    "Código Programa Orçamentário",
    "Nome Programa Orçamentário",
    "Código Ação",
    "Nome Ação",
    "Código Categoria Econômica",
    "Nome Categoria Econômica",
    "Valor Empenhado (R$)",
    "Valor Liquidado (R$)",
    "Valor Pago (R$)",
    "Valor Restos a Pagar Inscritos (R$)",
    "Valor Restos a Pagar Cancelado (R$)",
    "Valor Restos a Pagar Pagos (R$)",
)

# Bronze partition folders (the extraction day) and the staging audit columns.
BRONZE_DAY_COLUMNS = ("year", "month", "day")
AUDIT_COLUMNS = ("load_timestamp", "source_file_name")

# The period column every posting carries, in bronze/silver spelling.
PERIOD_COLUMN = "ano_e_mes_do_lancamento"

# The six money measures, in bronze and in silver/gold spelling.
BRONZE_AMOUNTS = (
    "valor_empenhado_r",
    "valor_liquidado_r",
    "valor_pago_r",
    "valor_restos_a_pagar_inscritos_r",
    "valor_restos_a_pagar_cancelado_r",
    "valor_restos_a_pagar_pagos_r",
)
MEASURES = tuple("vl_" + c[len("valor_"):] for c in BRONZE_AMOUNTS)

# The ten code columns of bronze.
BRONZE_CODES = (
    "codigo_orgao_superior",
    "codigo_orgao_subordinado",
    "codigo_unidade_gestora",
    "codigo_gestao",
    "codigo_unidade_orcamentaria",
    "codigo_funcao",
    "codigo_subfuncao",
    "codigo_programa_orcamentario",
    "codigo_acao",
    "codigo_categoria_economica",
)

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Gold fact: (ano, mes), the four dimension ids, the measures, the load time.
FACT_KEYS = ("ano", "mes", "id_orgao", "id_gestao", "id_unidade_gestora", "id_unidade_orcamentaria")
FACT_COLUMNS = FACT_KEYS + MEASURES + ("dt_carga",)
FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in FACT_KEYS]
    + [T.StructField(c, MONEY) for c in MEASURES]
    + [T.StructField("dt_carga", T.TimestampType())]
)


class Dimension:
    """A code dimension: which silver code/name pair becomes which gold id/name."""

    def __init__(self, table: str, code: str, name: str, key: str, label: str, tag: str):
        self.table = table      # gold table name, e.g. dim_orgao
        self.code = code        # silver code column
        self.name = name        # silver name column
        self.key = key          # gold id column (also the fact's foreign key)
        self.label = label      # gold name column
        self.tag = tag          # short name used in quality reports

    def __repr__(self) -> str:
        return f"Dimension({self.table})"


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("dim_orgao", "cd_orgao_superior", "nm_orgao_superior", "id_orgao", "nome_orgao", "orgao"),
    Dimension("dim_gestao", "cd_gestao", "nm_gestao", "id_gestao", "nome_gestao", "gestao"),
    Dimension(
        "dim_unidade_gestora", "cd_unidade_gestora", "nm_unidade_gestora",
        "id_unidade_gestora", "nome_unidade_gestora", "unidade_gestora",
    ),
    Dimension(
        "dim_unidade_orcamentaria", "cd_unidade_orcamentaria", "nm_unidade_orcamentaria",
        "id_unidade_orcamentaria", "nome_unidade_orcamentaria", "unidade_orcamentaria",
    ),
)
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}

# Names under which the given gold tables are stored in a tables folder.
GIVEN_GOLD_TABLES = {
    "ft_despesas": "gold_fato_gastos",
    "dim_orgao": "gold_dim_orgao",
    "dim_gestao": "gold_dim_gestao",
    "dim_unidade_gestora": "gold_dim_unidade_gestora",
    "dim_unidade_orcamentaria": "gold_dim_unidade_orcamentaria",
}

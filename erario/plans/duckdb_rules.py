"""The cleaning rules spelled in DuckDB SQL, for the reference queries.

These are independent re-statements of the rules in :mod:`erario.functions`
(money, codes, periods), used only to build reference SQL that tests run in
DuckDB over the same tables.
"""

from __future__ import annotations

PLAIN_NUMBER = r"^[+-]?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)$"


def money_digits(x: str) -> str:
    return f"trim(replace(replace(replace(trim({x}, ' '), 'R$', ''), '.', ''), ',', '.'), ' ')"


def brl(x: str) -> str:
    """decimal(18,2) of a Brazilian money text, NULL when unreadable."""
    d = money_digits(x)
    return f"(CASE WHEN regexp_matches({d}, '{PLAIN_NUMBER}') THEN TRY_CAST({d} AS DECIMAL(18,2)) END)"


def code(x: str) -> str:
    """Integer code of a code text."""
    return f"TRY_CAST(regexp_extract(trim({x}, ' '), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER)"


def code_text(x: str) -> str:
    return f"NULLIF(trim({x}, ' '), '')"


def period_piece(x: str, i: int) -> str:
    p = f"string_split({x}, '/')[{i}]"
    return f"(CASE WHEN regexp_matches({p}, '^[+-]?[0-9]+$') THEN TRY_CAST({p} AS INTEGER) END)"


def period_year(x: str) -> str:
    return period_piece(x, 1)


def period_month(x: str) -> str:
    return period_piece(x, 2)


def money_sum(x: str) -> str:
    return f"CAST(sum({x}) AS DECIMAL(28,2))"


_CODE_PAIRS = [
    ("orgao_superior", True),
    ("orgao_subordinado", True),
    ("unidade_gestora", True),
    ("gestao", True),
    ("unidade_orcamentaria", True),
    ("funcao", True),
    ("subfuncao", True),
    ("programa_orcamentario", True),
    ("acao", True),
    ("categoria_economica", True),
]
_AMOUNTS = [
    "empenhado_r",
    "liquidado_r",
    "pago_r",
    "restos_a_pagar_inscritos_r",
    "restos_a_pagar_cancelado_r",
    "restos_a_pagar_pagos_r",
]


def _silver_select() -> str:
    cols = ["ano_e_mes_do_lancamento"]
    for name, _ in _CODE_PAIRS:
        cols.append(f"{code('codigo_' + name)} AS cd_{name}")
        cols.append(f"nome_{name} AS nm_{name}")
    for name in _AMOUNTS:
        cols.append(f"{brl('valor_' + name)} AS vl_{name}")
    cols += [
        "load_timestamp",
        "source_file_name",
        f"{period_year('ano_e_mes_do_lancamento')} AS ano",
        f"{period_month('ano_e_mes_do_lancamento')} AS mes",
    ]
    return "SELECT\n  " + ",\n  ".join(cols) + "\nFROM bronze_lancamentos"


# Silver over every extraction day of bronze (without dt_processamento).
SILVER_VIEW_SQL = _silver_select()


def with_silver(body: str, more_ctes: str = "") -> str:
    """A query over ``silver`` computed from ``bronze_lancamentos``; further
    common table expressions (text starting with ``name AS (``) may follow."""
    extra = f", {more_ctes}" if more_ctes else ""
    return f"WITH silver AS (\n{SILVER_VIEW_SQL}\n){extra}\n{body}"

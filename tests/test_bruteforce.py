"""Queries without reference SQL, checked against plain-Python versions
computed from the same tables, or against their stated error bounds."""

from __future__ import annotations

import collections
import csv
import io
import math
import os
import re
import unicodedata
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from erario import run
from erario.operators.graph import connected_components
from erario.sources.csv_lines import STAGING_NAMES, file_report, staging_rows
from tests.conftest import normalize


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


# ---------------------------------------------------------------- CSV files


def _py_fields(text):
    return next(csv.reader(io.StringIO(text), delimiter=";", quotechar='"'), [""])


def _py_report(lines):
    files = collections.defaultdict(dict)
    for r in lines:
        files[r["caminho"]][r["linha"]] = r["conteudo"].decode("latin-1").removesuffix("\r")
    out = {}
    for path, content in files.items():
        if not re.fullmatch(r"entrada/[^/]*\.csv", path, flags=re.IGNORECASE) or not path.startswith("entrada/"):
            out[path] = ("ignored", 0)
            continue
        header = [h.replace(" ", "_").lower().strip() for h in _py_fields(content[1])]
        data = [_py_fields(t) for n, t in content.items() if n > 1]
        if any(h not in STAGING_NAMES for h in header) or any(len(d) != len(header) for d in data):
            out[path] = ("rejected", 0)
        else:
            out[path] = ("loaded", len(data))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_csv_file_report_matches_python(spark, sf001, sf):
    folder = os.path.join(os.path.dirname(sf001), sf)
    got = {r["caminho"]: (r["status"], r["linhas"]) for r in run.csv_file_report(spark, folder).collect()}
    assert got == _py_report(_table(folder, "csv_linhas"))


def test_csv_rules_on_made_up_lines(spark):
    header = ";".join(["Ano e mês do lançamento", "Código Órgão Superior", "Valor Pago (R$)"]).encode("latin-1")
    # made-up CSV lines for the test
    rows = [
        ("entrada/a.csv", 1, header + b"\r"),
        ("entrada/a.csv", 2, b'2025/01;"26000";"1.234,56"\r'),
        ("entrada/a.csv", 3, b'2025/02;"26;000";"R$ ""x"""'),
        ("entrada/b.csv", 1, header),
        ("entrada/b.csv", 2, b"2025/01;1;2;3"),
        ("entrada/c.CSV", 1, header + b";Observa\xe7\xe3o"),
        ("entrada/d.txt", 1, header),
        ("entrada/old/e.csv", 1, header),
        ("entrada/f.csv", 1, header),
    ]
    lines = spark.createDataFrame(rows, "caminho string, linha int, conteudo binary")
    report = {r["caminho"]: (r["status"], r["linhas"]) for r in file_report(lines).collect()}
    assert report == {
        "entrada/a.csv": ("loaded", 2),
        "entrada/b.csv": ("rejected", 0),
        "entrada/c.CSV": ("rejected", 0),
        "entrada/d.txt": ("ignored", 0),
        "entrada/old/e.csv": ("ignored", 0),
        "entrada/f.csv": ("loaded", 0),
    }
    staged = staging_rows(lines).orderBy("código_órgão_superior").collect()
    assert [(r["ano_e_mês_do_lançamento"], r["código_órgão_superior"], r["valor_pago_(r$)"]) for r in staged] == [
        ("2025/01", "26000", "1.234,56"),
        ("2025/02", "26;000", 'R$ "x"'),
    ]
    assert {r["source_file_name"] for r in staged} == {"a.csv"}
    assert staged[0]["nome_órgão_superior"] is None


# Expected staging, normalised and silver names of raw headers, written by hand.
HEADER_NAMES = {
    "Ano e mês do lançamento": ("ano_e_mês_do_lançamento", "ano_e_mes_do_lancamento", "ano_e_mes_do_lancamento"),
    "Código Órgão Superior": ("código_órgão_superior", "codigo_orgao_superior", "cd_orgao_superior"),
    "Nome Órgão Superior": ("nome_órgão_superior", "nome_orgao_superior", "nm_orgao_superior"),
    "Código Gestão": ("código_gestão", "codigo_gestao", "cd_gestao"),
    "Nome Ação": ("nome_ação", "nome_acao", "nm_acao"),
    "Valor Pago (R$)": ("valor_pago_(r$)", "valor_pago_r", "vl_pago_r"),
    "Observação": ("observação", "observacao", "observacao"),
}


def test_column_name_rules_on_known_headers(spark, sf001):
    got = {r["cabecalho"]: tuple(r)[1:] for r in run.column_name_rules(spark, sf001).collect()}
    known = {h: names for h, names in HEADER_NAMES.items() if h in got}
    assert len(known) >= 6
    assert {h: got[h] for h in known} == known


# ---------------------------------------------------------------- graph


def _py_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_connected_components_small_graphs(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    loops = [(500, 500), (7, 7)]
    cycle = [(200, 201), (201, 202), (202, 200), (203, 202)]
    edges = chain + star + loops + cycle + [(300, 45), (45, 44)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == _py_components(edges)


def _fold(t):
    t = "".join(c for c in unicodedata.normalize("NFD", t.lower()) if unicodedata.category(c) != "Mn")
    return re.sub(r"\s+", " ", t).strip()


def _py_code(t):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", (t or "").strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unit_entity_resolution_matches_union_find(spark, sf001, sf):
    folder = os.path.join(os.path.dirname(sf001), sf)
    links = set()
    for r in _table(folder, "bronze_lancamentos"):
        code, name = _py_code(r["codigo_unidade_gestora"]), r["nome_unidade_gestora"]
        if code is None or code < 0 or name is None:
            continue
        key = _fold(name)
        if key in ("", "sem informacao"):
            continue
        links.add((("c", code), ("n", key)))
    comp = _py_components(links)
    codes = {v[1]: comp[v] for v in comp if v[0] == "c"}
    groups = collections.defaultdict(set)
    for code, root in codes.items():
        groups[root].add(code)
    expected = {code: (min(groups[root]), len(groups[root])) for code, root in codes.items()}
    got = {r["cd_unidade_gestora"]: (r["grupo"], r["codigos"]) for r in run.unit_entity_resolution(spark, folder).collect()}
    assert got == expected


# ---------------------------------------------------------------- estimates and samples


@pytest.fixture(scope="module")
def fact_rows(sf001):
    return _table(sf001, "gold_fato_gastos")


def test_approx_distinct_units_within_bound(spark, sf001, fact_rows):
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in fact_rows:
        counts[r["id_orgao"]] += 1
        if r["id_unidade_gestora"] is not None:
            exact[r["id_orgao"]].add(r["id_unidade_gestora"])
    got = run.approx_distinct_units_by_agency(spark, sf001).collect()
    assert {r["id_orgao"] for r in got} == set(counts)
    close = 0
    for r in got:
        assert r["linhas"] == counts[r["id_orgao"]] and r["unidades_aprox"] >= 0
        n = len(exact[r["id_orgao"]])
        close += abs(r["unidades_aprox"] - n) <= 0.1 * n
    assert close >= 0.95 * len(got)


def test_approx_quantiles_within_rank_bound(spark, sf001, fact_rows):
    groups = collections.defaultdict(list)
    for r in fact_rows:
        if r["vl_pago_r"] is not None:
            groups[r["id_orgao"]].append(float(r["vl_pago_r"]))
    got = run.approx_paid_quantiles_by_agency(spark, sf001).collect()
    assert {r["id_orgao"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["id_orgao"]])
        n = len(values)
        assert r["linhas"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_top_units_bounds(spark, sf001, fact_rows):
    counts = collections.Counter(r["id_unidade_gestora"] for r in fact_rows if r["id_unidade_gestora"] is not None)
    n = sum(counts.values())
    got = {r["id_unidade_gestora"]: r["linhas_aprox"] for r in run.approx_top_units_by_rows(spark, sf001).collect()}
    for unit, c in counts.items():
        if c > 0.01 * n:
            assert unit in got
        if c < 0.005 * n:
            assert unit not in got
    for unit, approx in got.items():
        assert abs(approx - counts[unit]) <= 0.001 * n


def test_audit_sample_is_reproducible_sub_multiset(spark, sf001, fact_rows):
    a = run.audit_sample_by_agency(spark, sf001).collect()
    b = run.audit_sample_by_agency(spark, sf001).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    whole = collections.Counter(repr(tuple(normalize(v) for v in r.values())) for r in fact_rows)
    picked = collections.Counter(repr(tuple(normalize(v) for v in r)) for r in a)
    assert all(picked[k] <= whole[k] for k in picked)
    assert 0.005 * len(fact_rows) < len(a) < 0.02 * len(fact_rows)


def test_paid_forecast_matches_least_squares(spark, sf001, fact_rows):
    y = collections.defaultdict(lambda: [Decimal(0)] * 36)
    for r in fact_rows:
        ano, mes, org = r["ano"], r["mes"], r["id_orgao"]
        if org is None or ano is None or mes is None or not (2023 <= ano <= 2025 and 1 <= mes <= 12):
            continue
        y[org][(ano - 2023) * 12 + mes - 1] += r["vl_pago_r"] or 0
    got = {r["id_orgao"]: r for r in run.paid_forecast_by_agency(spark, sf001).collect()}
    assert set(got) == set(y)
    for org, ys in y.items():
        ts = list(range(36))
        mt, my = sum(ts) / 36, float(sum(ys)) / 36
        b = sum((t - mt) * (float(v) - my) for t, v in zip(ts, ys)) / sum((t - mt) ** 2 for t in ts)
        a = my - b * mt
        assert got[org]["inclinacao"] == pytest.approx(b, rel=1e-9, abs=1e-6)
        assert got[org]["intercepto"] == pytest.approx(a, rel=1e-9, abs=1e-6)
        assert got[org]["previsao"] == pytest.approx(a + 36 * b, rel=1e-9, abs=1e-6)


def test_star_join_never_multiplies_rows(spark, sf001):
    df = run.star_join(spark, sf001)
    fact = spark.read.parquet(os.path.join(sf001, "gold_fato_gastos.parquet"))
    assert df.count() <= fact.count()
    assert df.where(F.col("nome_orgao").isNull()).count() == 0

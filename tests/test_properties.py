"""Property checks: the Spark rules against plain-Python statements of the
same rules, on random batches of texts."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erario.functions import format_brl, parse_brl, parse_code, period_month, period_year

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# texts built from the characters that matter to the rules
money_texts = st.lists(
    st.one_of(
        st.text(alphabet="0123456789.,-+R$ ()", max_size=14),
        st.decimals(min_value=-10**15, max_value=10**15, places=3, allow_nan=False).map(
            lambda d: f"{d:,.3f}".replace(",", "_").replace(".", ",").replace("_", ".")
        ),
        st.none(),
    ),
    min_size=1,
    max_size=120,
)
code_texts = st.lists(st.one_of(st.text(alphabet="0123456789.+- TP", max_size=12), st.none()), min_size=1, max_size=120)
period_texts = st.lists(st.one_of(st.text(alphabet="0123456789/+- ", max_size=11), st.none()), min_size=1, max_size=120)


def py_brl(t):
    if t is None:
        return None
    d = t.strip(" ").replace("R$", "").replace(".", "").replace(",", ".").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", d):
        return None
    try:
        v = Decimal(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def py_code(t):
    if t is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def py_piece(t, i):
    if t is None:
        return None
    parts = t.split("/")
    if i >= len(parts) or not re.fullmatch(r"[+-]?[0-9]+", parts[i]):
        return None
    v = int(parts[i])
    return v if -(2**31) <= v < 2**31 else None


@SETTINGS
@given(texts=money_texts)
def test_money_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_brl(F.col("t"))).collect()]
    assert got == [py_brl(t) for t in texts]


@SETTINGS
@given(texts=code_texts)
def test_code_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_code(F.col("t"))).collect()]
    assert got == [py_code(t) for t in texts]


@SETTINGS
@given(texts=period_texts)
def test_period_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(period_year(F.col("t")), period_month(F.col("t"))).collect()]
    assert got == [(py_piece(t, 0), py_piece(t, 1)) for t in texts]


@SETTINGS
@given(values=st.lists(st.decimals(min_value=-(10**16) + 1, max_value=10**16 - 1, places=2, allow_nan=False),
                       min_size=1, max_size=100))
def test_format_then_parse_is_identity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    back = df.select(parse_brl(format_brl(F.col("v"))).alias("w"), "v").collect()
    assert all(r["v"] == r["w"] for r in back)

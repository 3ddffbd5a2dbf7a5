"""Naming rules: raw CSV header -> staging name -> normalised name -> silver name.

The rules run on the driver over schema names (metadata, never data), and as
an Arrow-batched pandas UDF when a report needs them over header texts or
over name values stored in the data.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substrings shortened by the silver naming rule, applied in this order.
ABBREVIATIONS = (("codigo", "cd"), ("nome", "nm"), ("valor", "vl"))

_NOT_NAME_CHAR = re.compile(r"[^a-z0-9_]")
_UNDERSCORES = re.compile(r"_+")
_WHITESPACE = re.compile(r"\s+")


def strip_marks(text: str) -> str:
    """Unicode NFD decomposition with the combining marks (category Mn) removed."""
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if unicodedata.category(ch) != "Mn")


def staging_name(header: str) -> str:
    """Staging column name: spaces to '_', lower-case, whitespace stripped."""
    return header.replace(" ", "_").lower().strip()


def normalized_name(header: str) -> str:
    """Lower-case, strip, spaces to '_', accents removed, keep only [a-z0-9_]."""
    name = header.lower().strip().replace(" ", "_")
    return _NOT_NAME_CHAR.sub("", strip_marks(name))


def silver_name(normalized: str) -> str:
    """Abbreviate codigo/nome/valor, collapse '_' runs, strip '_' at both ends."""
    name = normalized
    for long, short in ABBREVIATIONS:
        name = name.replace(long, short)
    return _UNDERSCORES.sub("_", name).strip("_")


def fold_name(text: str | None) -> str | None:
    """Name key for matching: lower-case, accents removed, whitespace collapsed."""
    if text is None:
        return None
    return _WHITESPACE.sub(" ", strip_marks(text.lower())).strip()


# Ship these helpers to Python workers by value, so executors need no copy
# of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAME_STRUCT = T.StructType(
    [
        T.StructField("nome_staging", T.StringType()),
        T.StructField("nome_normalizado", T.StringType()),
        T.StructField("nome_silver", T.StringType()),
    ]
)


@F.pandas_udf(_NAME_STRUCT)
def _header_names(headers: pd.Series) -> pd.DataFrame:
    staging = headers.map(lambda h: None if h is None else staging_name(h))
    normal = headers.map(lambda h: None if h is None else normalized_name(h))
    silver = normal.map(lambda n: None if n is None else silver_name(n))
    return pd.DataFrame({"nome_staging": staging, "nome_normalizado": normal, "nome_silver": silver})


@F.pandas_udf(T.StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def header_names(header: Column) -> Column:
    """Struct (nome_staging, nome_normalizado, nome_silver) of a header text."""
    return _header_names(header)


def folded(name: Column) -> Column:
    """Column version of :func:`fold_name`; apply it to distinct names only."""
    return _fold_names(name)

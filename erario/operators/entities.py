"""Entity resolution of managing units: codes linked through shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.codes import parse_code
from erario.functions.names import folded
from erario.config import checkpoint_dir
from erario.operators.graph import connected_components

# Folded names that carry no identity ("no information").
PLACEHOLDER_NAMES = ("", "sem informacao")


def unit_links(bronze: DataFrame, code_col: str = "codigo_unidade_gestora",
               name_col: str = "nome_unidade_gestora") -> DataFrame:
    """Distinct (code, name key) links of managing units.

    Codes are read by the code rule (NULL and negative placeholders left
    out); names are folded (case, accents, spacing) once per distinct raw
    name, so the Python helper never sees repeated values.
    """
    pairs = (
        bronze.select(parse_code(F.col(code_col)).alias("code"), F.col(name_col).alias("raw"))
        .where(F.col("code").isNotNull() & (F.col("code") >= 0) & F.col("raw").isNotNull())
        .distinct()
    )
    keys = pairs.select("raw").distinct().select("raw", folded(F.col("raw")).alias("key"))
    keys = keys.where(F.col("key").isNotNull() & ~F.col("key").isin(*PLACEHOLDER_NAMES))
    # the links feed several steps of the graph job: compute them once
    checkpoint_dir(bronze.sparkSession)
    return pairs.join(keys, "raw").select("code", "key").distinct().checkpoint()


def resolve_units(links: DataFrame) -> DataFrame:
    """Per linked code: its group (the least code of its component in the
    code-name graph) and the number of codes in that group.

    Each name is first contracted to the least code carrying it, so every
    code gets one edge per name to that representative: the graph keeps the
    components of the code-name graph, has only code vertices, and is mostly
    stars already, so few rounds of :func:`connected_components` remain. No
    name ever expands into all pairs of its codes.
    """
    representative = links.groupBy("key").agg(F.min("code").alias("rep"))
    edges = links.join(representative, "key").select(F.col("code").alias("u"), F.col("rep").alias("v"))
    comps = connected_components(edges)
    codes = comps.select(F.col("vertex").alias("cd_unidade_gestora"), F.col("component").alias("grupo"))
    sizes = codes.groupBy("grupo").agg(F.count(F.lit(1)).alias("codigos"))
    return codes.join(sizes, "grupo").select("cd_unidade_gestora", "grupo", "codigos")

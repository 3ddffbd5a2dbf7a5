"""Gold tables beyond the standard star: a fact with every code, and one with repaired codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.config import checkpoint_dir, run_time
from erario.functions.codes import code_text
from erario.functions.names import folded
from erario.operators.cleaning import to_silver
from erario.operators.entities import PLACEHOLDER_NAMES
from erario.operators.joins import bounded_broadcast
from erario.operators.star import fact_rows
from erario.plans.quality import code_name_pairs
from erario.schema import DIMENSIONS, MEASURES
from erario.sources import lake as lk
from erario.sources.lake import GOLD_DB, Lake

WIDE_FACT_TABLE = "ft_despesas_completa"
# Codes that the standard star leaves out, by the ending of their column names.
MORE_CODES = ("orgao_subordinado", "funcao", "subfuncao", "programa_orcamentario", "acao", "categoria_economica")
WIDE_IDS = (
    "id_orgao", "id_orgao_subordinado", "id_gestao", "id_unidade_gestora", "id_unidade_orcamentaria", "id_funcao", "id_subfuncao",
    "id_programa_orcamentario", "id_acao", "id_categoria_economica",
)
_ACTION = "texto_acao"  # the action's code as text, carried through the silver rules


def _code(name: str) -> Column:
    """Silver's code of that name; actions keep their text, which may hold letters."""
    return F.col(_ACTION if name == "acao" else f"cd_{name}")


def write_full_dictionary(spark: SparkSession, bronze: DataFrame, lake: Lake, loaded_at: dt.datetime | None = None) -> DataFrame:
    """A fact with every code of silver, and a dimension for each code that the standard
    star leaves out; returns the fact. The standard tables are not touched.

    The new dimensions have one row per id, so joining them never repeats a posting. All
    six come from one grouped pass over bronze, which reads only codes and names."""
    silver = to_silver(bronze.withColumn(_ACTION, code_text(F.col("codigo_acao"))), loaded_at)
    home = lake.database_location(GOLD_DB)
    checkpoint_dir(spark)
    named = silver.select(F.explode(F.array(*(
        F.struct(F.lit(n).alias("dimensao"), _code(n).cast("string").alias("id"), F.col(f"nm_{n}").alias("nome")) for n in MORE_CODES))).alias("d")).select("d.*")
    names = named.where("id is not null").groupBy("dimensao", "id").agg(F.max("nome").alias("nome")).checkpoint()
    for n in MORE_CODES:
        key = F.col("id").cast("string" if n == "acao" else "int").alias(f"id_{n}")
        lk.snapshot_overwrite(names.where(F.col("dimensao") == n).select(key, F.col("nome").alias(f"nome_{n}")), lake.gold(f"dim_{n}"), sort_by=[f"id_{n}"])
        lk.publish(spark, GOLD_DB, f"dim_{n}", lake.gold(f"dim_{n}"), home)

    source = {d.key: F.col(d.code) for d in DIMENSIONS} | {f"id_{n}": _code(n) for n in MORE_CODES}
    fact = silver.select("ano", "mes", *(source[i].alias(i) for i in WIDE_IDS), *MEASURES, F.lit(loaded_at or run_time()).alias("dt_carga"))
    lk.partition_overwrite(fact, lake.gold(WIDE_FACT_TABLE), ["ano", "mes"])
    lk.publish(spark, GOLD_DB, WIDE_FACT_TABLE, lake.gold(WIDE_FACT_TABLE), home, partitioned=True)
    return lk.read_table(spark, lake.gold(WIDE_FACT_TABLE))


def repaired_fact(silver: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The fact with missing codes filled in from their names, and how many in ``reparados``.

    A code is missing when it is NULL or negative. It becomes the only real code that goes
    with the row's name anywhere in silver; names are compared without case, accents and
    extra spaces. If there is no such code, or more than one, the row keeps what it has."""
    checkpoint_dir(silver.sparkSession)
    pairs = code_name_pairs(silver).where(F.col("nome").isNotNull()).distinct()
    keys = pairs.select("nome").distinct().select("nome", folded(F.col("nome")).alias("chave"))
    keyed = pairs.join(keys.where(~F.col("chave").isin(*PLACEHOLDER_NAMES)), "nome").checkpoint()
    only = keyed.where("codigo >= 0").groupBy("dimensao", "chave").agg(F.min("codigo").alias("reparo"), F.max("codigo").alias("outro")).where("reparo = outro")
    repairs = keyed.where("codigo is null or codigo < 0").select("dimensao", "chave", "nome").distinct().join(only, ["dimensao", "chave"]).checkpoint()

    repaired = F.lit(0)
    for d in DIMENSIONS:
        own = repairs.where(F.col("dimensao") == d.tag).select(F.col("nome").alias(d.name), F.col("reparo").alias(f"_{d.tag}"))
        silver = silver.join(bounded_broadcast(own), d.name, "left")
        mends = (F.col(d.code).isNull() | (F.col(d.code) < 0)) & F.col(f"_{d.tag}").isNotNull()
        silver = silver.withColumns({f"_repara_{d.tag}": mends, d.code: F.when(mends, F.col(f"_{d.tag}")).otherwise(F.col(d.code))})
        repaired = repaired + F.col(f"_repara_{d.tag}").cast("int")
    fact = fact_rows(silver.withColumn("vl_reparados", repaired), loaded_at)
    return fact.withColumnRenamed("vl_reparados", "reparados").select(*(c for c in fact.columns if c != "vl_reparados"), "reparados")

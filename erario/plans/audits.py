"""Audits of spending: lost or doubled months, renamed codes, odd payments, open bills.

Each audit first sums or counts its rows per group, combined in every task. Windows
and comparisons see only those groups: a month of a code, a unit or a payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.money import parse_brl
from erario.functions.names import folded
from erario.functions.periods import month_index, period_month, period_year, valid_month
from erario.operators.entities import PLACEHOLDER_NAMES
from erario.operators.loads import first_loads
from erario.plans.quality import code_name_pairs
from erario.schema import DIMENSIONS, MONEY_SUM, PERIOD_COLUMN

FULL_AGE = 24  # months after which a month's files count as complete
AUDITED = {"vl_empenhado_r": "dif_empenhado", "vl_liquidado_r": "dif_liquidado", "vl_pago_r": "dif_pago"}


def _period(year: Column, month: Column) -> Column:
    return (year * 100 + month).cast("int")


def fact_differences(gold: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Months and agencies in which two facts differ in rows or in any audited sum.

    The second fact's amounts count as negative, so one sum over both gives the
    difference and neither side has to meet the other in a join. NULL keys are groups
    of their own, and NULL amounts count as 0.
    """
    keys = ["ano", "mes", "id_orgao"]

    def side(fact: DataFrame, sign: int) -> DataFrame:
        return fact.select(*keys, F.lit(sign).alias("lado"), *((F.coalesce(F.col(c), F.lit(0)) * sign).cast("decimal(18,2)").alias(c) for c in AUDITED))

    sums = side(gold, 1).unionByName(side(rebuilt, -1)).groupBy(*keys).agg(
        F.count_if(F.col("lado") == 1).alias("linhas_gold"),
        F.count_if(F.col("lado") == -1).alias("linhas_bronze"),
        *(F.sum(c).cast(MONEY_SUM).alias(name) for c, name in AUDITED.items()),
    )
    differs = F.col("linhas_gold") != F.col("linhas_bronze")
    for name in AUDITED.values():
        differs = differs | (F.col(name) != 0)
    return sums.where(differs)


def code_name_history(silver: DataFrame) -> DataFrame:
    """The names that each code has carried, with the first and last month of each.

    A code's name in a month is the one on most of its rows, the least one on ties.
    Names are compared without case, accents and extra spaces; one of the texts as
    written comes along. Months without a name don't end a run, another name does.
    """
    rows = silver.where(F.col("ano").between(1, 9999) & valid_month(F.col("mes")))
    counted = (
        code_name_pairs(rows, _period(F.col("ano"), F.col("mes")).alias("periodo"))
        .where((F.col("codigo") >= 0) & F.col("nome").isNotNull())
        .groupBy("dimensao", "codigo", "periodo", F.col("nome").alias("nome_original")).agg(F.count(F.lit(1)).alias("linhas"))
    )
    names = counted.select("nome_original").distinct().select("nome_original", folded(F.col("nome_original")).alias("nome"))
    names = names.where(F.col("nome").isNotNull() & ~F.col("nome").isin(*PLACEHOLDER_NAMES))
    by_name = counted.join(names, "nome_original").groupBy("dimensao", "codigo", "periodo", "nome").agg(
        F.sum("linhas").alias("linhas"), F.min("nome_original").alias("nome_original"))
    most = F.min(F.struct((-F.col("linhas")).alias("menos"), "nome", "nome_original")).alias("m")
    monthly = by_name.groupBy("dimensao", "codigo", "periodo").agg(most).select("dimensao", "codigo", "periodo", "m.nome", "m.nome_original")
    months = Window.partitionBy("dimensao", "codigo").orderBy("periodo")
    starts = F.coalesce(F.lag("nome").over(months) != F.col("nome"), F.lit(True)).cast("int")
    runs = monthly.withColumn("comeca", starts).withColumn("trecho", F.sum("comeca").over(months))
    return runs.groupBy("dimensao", "codigo", "trecho", "nome").agg(
        F.min("nome_original").alias("nome_original"),
        F.min("periodo").alias("primeiro_periodo"),
        F.max("periodo").alias("ultimo_periodo"),
    ).drop("trecho")


def first_digit_audit(fact: DataFrame) -> DataFrame:
    """How often each leading digit occurs in an agency's paid amounts, against
    Benford's law: nine rows per agency, with the mean deviation in each."""
    digit = F.regexp_extract(F.col("vl_pago_r").cast("string"), "[1-9]", 0)
    paid = fact.where(F.col("id_orgao").isNotNull() & (F.col("vl_pago_r") != 0)).select("id_orgao", digit.alias("d"))
    counts = paid.groupBy("id_orgao").agg(
        F.count(F.lit(1)).alias("total"), F.array(*(F.count_if(F.col("d") == str(d)) for d in range(1, 10))).alias("linhas"))
    expected = F.array(*(F.log10(F.lit(1 + 1 / d)) for d in range(1, 10)))
    observed = F.transform("linhas", lambda n: n / F.col("total"))
    deviation = F.aggregate(F.zip_with("observado", "esperado", lambda o, e: F.abs(o - e)), F.lit(0.0), lambda a, b: a + b) / 9
    return (
        counts.select("id_orgao", "linhas", observed.alias("observado"), expected.alias("esperado"))
        .select("id_orgao", F.posexplode(F.arrays_zip("linhas", "observado", "esperado")).alias("i", "v"), deviation.alias("desvio_medio"))
        .select("id_orgao", (F.col("i") + 1).alias("digito"), "v.linhas", "v.observado", "v.esperado", "desvio_medio")
    )


def repeated_payments(fact: DataFrame) -> DataFrame:
    """Series of equal payments by the same unit, each in the month of the one before
    or in the next: possible double payments, or instalments.

    More payments than months means that a month paid the amount twice."""
    alike = [d.key for d in DIMENSIONS] + ["valor"]
    rows = fact.where((F.col("vl_pago_r") > 0) & F.col("ano").between(1, 9999) & valid_month(F.col("mes"))).dropna(subset=alike[:-1])
    monthly = rows.groupBy(*alike[:-1], F.col("vl_pago_r").alias("valor"), "ano", "mes").agg(F.count(F.lit(1)).alias("n"))
    monthly = monthly.withColumn("indice", month_index(F.col("ano"), F.col("mes")))
    months = Window.partitionBy(*alike).orderBy("indice")
    starts = F.coalesce(F.col("indice") - F.lag("indice").over(months) > 1, F.lit(True)).cast("int")
    series = monthly.withColumn("comeca", starts).withColumn("serie", F.sum("comeca").over(months))
    period = _period(F.col("ano"), F.col("mes"))
    return series.groupBy(*alike, "serie").agg(
        F.min(period).alias("primeiro_periodo"), F.max(period).alias("ultimo_periodo"),
        F.sum("n").alias("pagamentos"), F.count(F.lit(1)).alias("meses"),
    ).where(F.col("pagamentos") > 1).drop("serie")


def unpaid_ageing_by_unit(fact: DataFrame) -> DataFrame:
    """Verified amounts that are still open, by month, when all that a unit pays in a
    year settles the oldest months first.

    A month owes what it verified and what it paid back; it settles what it paid and
    what it annulled. Nothing passes to another year."""
    unit, year = "id_unidade_gestora", "ano"
    rows = fact.where(F.col(unit).isNotNull() & F.col(year).isNotNull() & valid_month(F.col("mes")))
    amount = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).cast(MONEY_SUM)
    monthly = rows.groupBy(unit, year, "mes").agg(amount("vl_liquidado_r").alias("v"), amount("vl_pago_r").alias("p"))
    positive = lambda c: F.greatest(c, F.lit(0).cast(MONEY_SUM))
    both = lambda a, b: (positive(F.col(a)) + positive(-F.col(b))).cast("decimal(29,2)")
    own_year = Window.partitionBy(unit, year)
    owed = monthly.select(unit, year, "mes", both("v", "p").alias("divida"), both("p", "v").alias("quitado")).select(
        unit, year, "mes", "divida", F.sum("quitado").over(own_year).alias("quitado"),
        F.sum("divida").over(own_year.orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)).alias("acumulado"))
    still = F.least(F.col("divida"), F.col("acumulado") - F.col("quitado")).cast("decimal(29,2)")
    last = rows.groupBy(year).agg(F.max("mes").alias("ultimo"))
    return owed.withColumn("em_aberto", still).where(F.col("em_aberto") > 0).join(last, year).select(
        unit, year, "mes", "divida", "em_aberto", (F.col("ultimo") - F.col("mes")).alias("idade_meses"))


def expected_month_totals(bronze: DataFrame) -> DataFrame:
    """What each month will have paid once its late files are in.

    Files arrive up to ``FULL_AGE`` months after their period. How much the totals of
    earlier months grew from one age to the next tells how much a younger month still
    has to grow. Each file counts by its first load, so reloads are no growth.
    """
    first = first_loads(bronze).select("year", "month", PERIOD_COLUMN, "valor_pago_r")
    landed = lambda y, m: month_index(F.col(y).cast("int"), F.col(m).cast("int"))
    rows = first.select(
        landed("year", "month").alias("extraido"), period_year(F.col(PERIOD_COLUMN)).alias("ano"), period_month(F.col(PERIOD_COLUMN)).alias("mes"),
        F.coalesce(parse_brl(F.col("valor_pago_r")), F.lit(0)).alias("pago")).where(F.col("ano").isNotNull() & valid_month(F.col("mes")))
    age = F.col("extraido") - month_index(F.col("ano"), F.col("mes"))
    by_age = rows.withColumn("k", age.cast("int")).where(F.col("k").between(0, FULL_AGE)).groupBy("ano", "mes", "k").agg(F.sum("pago").cast(MONEY_SUM).alias("pago"))
    latest = bronze.agg(F.max(landed("year", "month"))).first()[0] or 0
    own = F.least(F.lit(latest) - month_index(F.col("ano"), F.col("mes")), F.lit(FULL_AGE)).cast("int")
    months = by_age.select("ano", "mes").distinct().withColumn("idade", own)

    # Every month at every age it has reached: at most 25 rows each.
    ages = months.select("*", F.explode(F.sequence(F.lit(0), "idade")).alias("k")).join(by_age, ["ano", "mes", "k"], "left")
    month = Window.partitionBy("ano", "mes").orderBy("k")
    totals = ages.select("ano", "mes", "idade", "k", F.sum(F.coalesce("pago", F.lit(0))).over(month).cast(MONEY_SUM).alias("total"))
    totals = totals.withColumn("depois", F.lead("total").over(month))
    sums = totals.where("k < idade").groupBy("k").agg(F.sum("depois").alias("depois"), F.sum("total").alias("antes"))
    ratio = F.col("depois").cast("double") / F.col("antes").cast("double")
    growth = sums.select("k", F.when((F.col("depois") > 0) & (F.col("antes") > 0), ratio).otherwise(1.0).alias("cresce"))
    now = totals.where("k = idade").select("ano", "mes", "idade", F.col("total").alias("total_atual"))
    ahead = F.when(F.col("idade") < FULL_AGE, F.sequence("idade", F.lit(FULL_AGE - 1)))
    return (
        now.select("*", F.explode_outer(ahead).alias("k")).join(growth, "k", "left")
        .groupBy("ano", "mes", "idade", "total_atual").agg(F.product(F.coalesce("cresce", F.lit(1.0))).alias("cresce"))
        .select("ano", "mes", "idade", "total_atual", (F.col("total_atual").cast("double") * F.col("cresce")).alias("previsao"))
    )

"""The batch jobs: bronze -> silver, silver -> gold, and the daily refresh.

Each job is a handful of declarative plans and writes; no job collects data
to the driver. Writes go to a :class:`~erario.sources.lake.Lake` and every
table is published in the catalog (``silver_db`` and ``gold_db``).
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.config import run_time
from erario.operators.cleaning import to_silver
from erario.operators.star import code_dimension, dimension_keys, fact_rows, split_dimension
from erario.schema import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, MONEY_SUM
from erario.sources import lake as lk
from erario.sources.bronze import bronze_day, day_parts, latest_day
from erario.sources.lake import GOLD_DB, SILVER_DB, SILVER_TABLE, Lake
from erario.sources.versions import find_version, read_version, roll_back, version_numbers

log = logging.getLogger(__name__)

# Writer tasks per fact month when spreading is asked for (None: no shuffle).
FILES_PER_MONTH = None


def write_silver(spark: SparkSession, silver: DataFrame, lake: Lake, fmt: str = "parquet") -> DataFrame:
    """Overwrite silver as a full snapshot (schema may grow) and publish it."""
    lk.snapshot_overwrite(silver, lake.silver, fmt)
    lk.publish(spark, SILVER_DB, SILVER_TABLE, lake.silver, lake.database_location(SILVER_DB), fmt)
    return lk.read_table(spark, lake.silver, fmt)


def bronze_to_silver(spark: SparkSession, bronze: DataFrame, lake: Lake, run_date: dt.date | str | None = None,
                     processed_at: dt.datetime | None = None, fmt: str = "parquet") -> DataFrame | None:
    """Clean one extraction day of bronze into the silver snapshot.

    ``bronze`` carries the ``year/month/day`` texts (a flat table or a landed
    folder). ``run_date`` defaults to the latest day present. A day without
    rows ends the job successfully with nothing written (returns None).
    """
    if run_date is None:
        run_date = latest_day(bronze)
        if run_date is None:
            log.warning("Bronze is empty: nothing to do")
            return None
    day_rows = bronze_day(bronze, run_date)
    if day_rows.isEmpty():
        log.warning("No bronze rows for %s: silver untouched", run_date)
        return None
    return write_silver(spark, to_silver(day_rows, processed_at or run_time()), lake, fmt)


def read_fact(spark: SparkSession, lake: Lake, fmt: str = "parquet") -> DataFrame:
    """The gold fact with its partition columns typed and in model order. Columns
    that the model doesn't name follow."""
    df = lk.read_table(spark, lake.fact, fmt)
    extra = [c for c in df.columns if c not in FACT_COLUMNS]
    cols = [F.col(c).cast("int").alias(c) if c in ("ano", "mes") else F.col(c) for c in FACT_COLUMNS if c in df.columns]
    return df.select(*cols, *extra)


def write_dimensions(spark: SparkSession, silver: DataFrame, lake: Lake, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Full overwrite of the four code dimensions (skipping incomplete ones)
    and of the time dimension, each sorted by its key and published.

    All five come from one pass over silver (:func:`dimension_keys`); that
    small distinct result is cached while the five tables are written.
    """
    tables = [d for d in DIMENSIONS if code_dimension(silver, d) is not None]  # warns on a skip
    keys = dimension_keys(silver).persist(StorageLevel.MEMORY_AND_DISK)
    targets = [(d.table, [d.key]) for d in tables] + [("dim_tempo", ["ano", "mes"])]
    try:
        keys.count()  # one pass over silver fills the cache
        # five small independent writes: run them as concurrent Spark jobs
        with ThreadPoolExecutor(max_workers=len(targets)) as pool:
            written = [
                pool.submit(lk.snapshot_overwrite, split_dimension(keys, table), lake.gold(table), fmt, key)
                for table, key in targets
            ]
            for w in written:
                w.result()
    finally:
        keys.unpersist()
    out: dict[str, DataFrame] = {}
    for table, _ in targets:
        lk.publish(spark, GOLD_DB, table, lake.gold(table), lake.database_location(GOLD_DB), fmt)
        out[table] = lk.read_table(spark, lake.gold(table), fmt)
    return out


def write_fact_months(spark: SparkSession, fact: DataFrame, lake: Lake, fmt: str = "parquet",
                      files_per_month: int | None = FILES_PER_MONTH) -> DataFrame:
    """Replace the fact's months present in ``fact``, keep the others, publish."""
    lk.partition_overwrite(fact, lake.fact, ["ano", "mes"], fmt, files_per_month)
    lk.publish(spark, GOLD_DB, lk.FACT_TABLE, lake.fact, lake.database_location(GOLD_DB), fmt, partitioned=True)
    return read_fact(spark, lake, fmt)


def silver_to_gold(spark: SparkSession, silver: DataFrame, lake: Lake, loaded_at: dt.datetime | None = None,
                   fmt: str = "parquet") -> dict[str, DataFrame]:
    """Model silver as the star schema: five dimensions and the fact.

    The dimensions come from one distinct pass over silver; the fact is a
    projection written by month. Returns the written tables read back, keyed by table name
    (``ft_despesas`` for the fact, absent when it was skipped).
    """
    out = write_dimensions(spark, silver, lake, fmt)
    fact = fact_rows(silver, loaded_at or run_time())
    if fact is not None:
        out[lk.FACT_TABLE] = write_fact_months(spark, fact, lake, fmt)
    return out


def bootstrap_fact(spark: SparkSession, existing: DataFrame, lake: Lake, fmt: str = "parquet") -> None:
    """Seed the lake's fact from an existing fact table, once.

    Skipped when the lake already holds a committed fact, so a rerun after a
    stop never rolls back months refreshed since.
    """
    if lk.existing_schema(spark, lake.fact, fmt) is None:
        lk.partition_overwrite(existing, lake.fact, ["ano", "mes"], fmt, FILES_PER_MONTH)


def daily_batch_refresh(spark: SparkSession, bronze: DataFrame, lake: Lake, run_date: dt.date | str | None = None,
                        existing_fact: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """The daily run: bronze -> silver for one day, then the day's gold.

    Silver is overwritten with the day's rows, the dimensions are rebuilt from
    them, and only the fact months the day carries are replaced (NULL ano or
    mes form months of their own). Rerunning gives the same rows, dt_carga
    aside. Without rows for the day nothing is written and the current fact
    is returned.
    """
    if run_date is None:
        run_date = latest_day(bronze)
    if run_date is None or bronze_day(bronze, run_date).isEmpty():
        log.warning("No bronze rows for %s: nothing written", run_date)
        return _current_fact(spark, lake, existing_fact, fmt)
    if existing_fact is not None:
        bootstrap_fact(spark, existing_fact, lake, fmt)
    now = run_time()
    silver = write_silver(spark, to_silver(bronze_day(bronze, run_date), now), lake, fmt)
    write_dimensions(spark, silver, lake, fmt)
    fact = fact_rows(silver, now)
    if fact is None:
        return read_fact(spark, lake, fmt)
    return write_fact_months(spark, fact, lake, fmt)


def _current_fact(spark: SparkSession, lake: Lake, existing_fact: DataFrame | None, fmt: str) -> DataFrame:
    """The lake's fact when it holds one, else the existing fact as given
    (an empty fact when there is neither)."""
    if lk.existing_schema(spark, lake.fact, fmt) is not None:
        return read_fact(spark, lake, fmt)
    if existing_fact is not None:
        return existing_fact
    return spark.createDataFrame([], FACT_SCHEMA)


def day_or_earlier(run_date: dt.date | str) -> Column:
    """Bronze rows that were extracted by ``run_date``, as a filter that prunes day folders."""
    y, m, d = day_parts(run_date)
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    return (year < y) | ((year == y) & ((month < m) | ((month == m) & (day <= d))))


def touched_months_rebuild(spark: SparkSession, bronze: DataFrame, lake: Lake, run_date: dt.date | str | None = None,
                           existing_fact: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Rebuild every fact month that a day's extract touches, from all days up to it.

    :func:`daily_batch_refresh` replaces a month by what the day carries, so a late
    file would push out the month's earlier rows; here it adds to them. Only the
    touched months are cleaned and written, and they replace the stored ones all at
    once. Running again gives the same rows, dt_carga aside. Without rows for the day
    the fact stays as it is.
    """
    run_date = run_date or latest_day(bronze)
    if run_date is None or bronze_day(bronze, run_date).isEmpty():
        log.warning("No bronze rows for %s: nothing written", run_date)
        return _current_fact(spark, lake, existing_fact, fmt)
    if existing_fact is not None:
        bootstrap_fact(spark, existing_fact, lake, fmt)
    touched = to_silver(bronze_day(bronze, run_date)).select(F.col("ano").alias("_ano"), F.col("mes").alias("_mes")).distinct()
    silver = to_silver(bronze.where(day_or_earlier(run_date)))
    same_month = silver["ano"].eqNullSafe(touched["_ano"]) & silver["mes"].eqNullSafe(touched["_mes"])
    return write_fact_months(spark, fact_rows(silver.join(touched, same_month, "left_semi"), run_time()), lake, fmt)


def restore_fact(spark: SparkSession, lake: Lake, version: int) -> DataFrame:
    """Make an older version of the stored fact the current one, and publish it.

    Its rows come back as they were stored; nothing is rebuilt from the layers below."""
    roll_back(spark, lake.fact, version)
    lk.publish(spark, GOLD_DB, lk.FACT_TABLE, lake.fact, lake.database_location(GOLD_DB), partitioned=True)
    return read_fact(spark, lake)


def fact_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows, paid total and last load of every month in every stored version of the fact."""
    out = None
    for number in version_numbers(spark, lake.fact):
        fact = read_version(spark, lake.fact, find_version(spark, lake.fact, number))
        months = fact.groupBy(F.lit(number).alias("versao"), "ano", "mes").agg(
            F.count(F.lit(1)).alias("linhas"), F.sum("vl_pago_r").cast(MONEY_SUM).alias("total_pago"), F.max("dt_carga").alias("ultima_carga"))
        out = months if out is None else out.unionByName(months)
    if out is None:
        raise ValueError(f"{lake.fact} has no stored version")
    return out


def snapshot_replace(spark: SparkSession, first: DataFrame, second: DataFrame, path: str,
                     fmt: str = "parquet") -> DataFrame:
    """Write ``first`` as a table, then overwrite it with ``second``.

    The result holds exactly the second snapshot's rows with the columns of
    both; columns missing from the second are NULL.
    """
    lk.snapshot_overwrite(first, path, fmt)
    lk.snapshot_overwrite(second, path, fmt)
    return lk.read_table(spark, path, fmt)

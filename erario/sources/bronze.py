"""Bronze: staged postings landed by extraction day (``year/month/day`` texts)."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.schema import BRONZE_DAY_COLUMNS

log = logging.getLogger(__name__)


def day_parts(run_date: dt.date | str) -> tuple[str, str, str]:
    """Zero-padded ``(year, month, day)`` folder texts of an extraction day."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return f"{run_date.year:04d}", f"{run_date.month:02d}", f"{run_date.day:02d}"


def day_filter(run_date: dt.date | str):
    y, m, d = day_parts(run_date)
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)


def latest_day(bronze: DataFrame) -> dt.date | None:
    """The latest extraction day present (one small aggregate over 3 columns)."""
    row = bronze.select(F.max(F.struct(*BRONZE_DAY_COLUMNS)).alias("d")).first()
    if row is None or row["d"] is None:
        return None
    y, m, d = row["d"]
    return dt.date(int(y), int(m), int(d))


def days_present(bronze: DataFrame) -> DataFrame:
    """Distinct extraction days, as a small DataFrame sorted by date."""
    return bronze.select(*BRONZE_DAY_COLUMNS).distinct().orderBy(*BRONZE_DAY_COLUMNS)


def bronze_day(bronze: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Rows of one extraction day, without the day columns.

    On a ``year=/month=/day=`` folder layout the filter prunes partitions; on
    a flat Parquet table it is pushed into the scan as row-group filters.
    """
    return bronze.where(day_filter(run_date)).drop(*BRONZE_DAY_COLUMNS)


def bronze_schema(columns: list[str]) -> T.StructType:
    """All-text schema of landed bronze, except the load timestamp."""
    return T.StructType(
        [T.StructField(c, T.TimestampType() if c == "load_timestamp" else T.StringType()) for c in columns]
    )


def read_landed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All landed days under ``root``; day texts keep their leading zeros."""
    return spark.read.schema(schema).parquet(root)


def read_landed_day(spark: SparkSession, root: str, run_date: dt.date | str,
                    schema: T.StructType | None = None) -> DataFrame | None:
    """One landed day folder, or None when that day was never landed.

    Only a missing folder is treated as "nothing to do"; every other error
    propagates. A folder without files has no rows when ``schema`` is given, and
    is such an error when its columns would have to come from its files.
    """
    y, m, d = day_parts(run_date)
    path = f"{root.rstrip('/')}/year={y}/month={m}/day={d}"
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([f for f in schema.fields if f.name not in BRONZE_DAY_COLUMNS]))
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing folder surfaces here
        return df
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            log.warning("No bronze folder for %s: nothing to do", path)
            return None
        raise

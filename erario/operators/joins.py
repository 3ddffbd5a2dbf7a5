"""Join helpers: broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that may be shipped whole to every task; a session
# may lower or raise it with this setting.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_ROWS_SETTING = "spark.erario.broadcast.maxRows"


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    Meant for stored tables such as dimensions, whose count is one cheap
    scan. Above the bound the join is left to Catalyst and AQE, which shuffle
    both sides and split skewed partitions. For a side derived from a large
    scan (an aggregate), counting would run that scan twice: join it plainly
    and let adaptive execution broadcast it from its measured runtime size.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)))
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_name_per_id(dim: DataFrame, key: str, label: str) -> DataFrame:
    """One row per id with one of its names (the greatest), so joining the
    dimension never multiplies fact rows. NULL ids are dropped: they never
    match an equi-join."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))

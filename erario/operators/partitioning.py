"""Keeping CPU-heavy steps parallel when the input arrives under-split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_thin_input(df: DataFrame, min_partitions: int | None = None, in_turn: bool = False) -> DataFrame:
    """Deal rows over the cluster when a scan yields too few partitions.

    A table stored as a few large files with one row group each is read by a
    few tasks, and everything fused into that scan (the cleaning rules parse
    every value) runs on a few cores. Below ``min_partitions`` (default: the
    cluster's default parallelism) the rows are redistributed evenly first;
    a well-split input, the normal case at scale, is returned untouched. Planning
    alone tells the partitions of a scan; an input behind a shuffle is computed up
    to that shuffle first, so pass scans.

    Rows are dealt by the hash of their place in the scan. A plain ``repartition(n)``
    would first sort all rows of each scan task, in memory that grows with the file.
    With ``in_turn`` the place itself decides, so that all parts get equally many rows.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    place = F.monotonically_increasing_id()
    if in_turn:
        return df.repartitionById(target, F.pmod(place, F.lit(target)).cast("int"))
    return df.repartition(target, place)

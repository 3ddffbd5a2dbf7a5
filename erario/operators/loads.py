"""Source files in bronze: which of their loads counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.schema import BRONZE_DAY_COLUMNS


def first_loads(bronze: DataFrame) -> DataFrame:
    """The rows of each source file's first load, from the first day that extracted it."""
    return _chosen_loads(bronze, F.min)


def latest_loads(bronze: DataFrame) -> DataFrame:
    """The rows of each source file's latest load, from the last day that extracted it.

    A file that was loaded twice, or extracted on several days, counts once. Equal rows
    of one load and day all stay, because they can be real postings. The latest load is
    a maximum per file, combined in each task, so raw rows are neither sorted nor
    grouped; the few files then select their rows in a join.
    """
    return _chosen_loads(bronze, F.max)


def _chosen_loads(bronze: DataFrame, choose: Callable[[Column], Column]) -> DataFrame:
    load = ["load_timestamp", *BRONZE_DAY_COLUMNS]
    chosen = bronze.groupBy("source_file_name").agg(choose(F.struct(*load)).alias("load")).select("source_file_name", "load.*")
    return bronze.join(chosen, ["source_file_name", *load], "left_semi").select(*bronze.columns)

"""Lake tables: layout, snapshot and month overwrites, catalog publication.

Layout under one lake root::

    bronze/                      landed postings, year=/month=/day= folders
    silver/tb_stg_governo_gastos typed silver snapshot
    silver/quarentena_valores    amount texts that could not be read
    gold/dim_*                   the five dimensions (full snapshots)
    gold/ft_despesas             the fact by ano and mes
    _state/                      streaming progress and state

Silver, the dimensions and the fact keep their versions (see
:mod:`erario.sources.versions`): an overwrite leaves the old rows readable until
the new ones are complete. Parquet is the default format; a caller with Delta on
the classpath passes ``fmt="delta"`` and gets that format's own versions.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.sources.versions import add_rows, find_version, publish_version, read_version

log = logging.getLogger(__name__)

SILVER_DB = "silver_db"
GOLD_DB = "gold_db"
SILVER_TABLE = "tb_stg_governo_gastos"
SILVER_STREAM_TABLE = f"{SILVER_TABLE}_stream"
QUARANTINE_TABLE = "quarentena_valores"
FACT_TABLE = "ft_despesas"
# Rows per output file of landed bronze batches.
BRONZE_BATCH_ROWS = 35_000

_MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Lake:
    """Paths of one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{SILVER_TABLE}"

    @property
    def silver_stream(self) -> str:
        """Silver rows appended by the stream. Its file log hides every file it
        did not write, so batch silver lives in another folder."""
        return f"{self.root}/silver/{SILVER_STREAM_TABLE}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/{QUARANTINE_TABLE}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def fact(self) -> str:
        return self.gold(FACT_TABLE)

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    def database_location(self, database: str) -> str:
        layer = database.split("_")[0]
        return f"{self.root}/{layer}/{database}.db"

    def __repr__(self) -> str:
        return f"Lake({self.root})"


def is_missing(error: AnalysisException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else None
    return condition in _MISSING or any(m in str(error) for m in _MISSING)


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the table stored at ``path``, all its partitions merged, or None
    when there is none yet."""
    version = find_version(spark, path) if fmt == "parquet" else None
    if version:
        return version.schema
    try:
        return spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
    except AnalysisException as e:
        if is_missing(e):
            return None
        raise


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Current contents of a table, old and new columns merged. A table with versions
    names its schema, so only other folders have their file footers read."""
    version = find_version(spark, path) if fmt == "parquet" else None
    if version:
        return read_version(spark, path, version)
    reader = spark.read.format(fmt).option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def align_to_existing(df: DataFrame, old: T.StructType | None) -> DataFrame:
    """Columns of the old table first (missing ones as NULL), then new columns.

    Raises TypeError when a column exists in both with different types, so
    an incompatible snapshot fails before anything is written.
    """
    if old is None:
        return df
    new_types = {f.name: f.dataType for f in df.schema.fields}
    conflicts = [
        f"{f.name}: {f.dataType.simpleString()} -> {new_types[f.name].simpleString()}"
        for f in old.fields
        if f.name in new_types and new_types[f.name] != f.dataType
    ]
    if conflicts:
        raise TypeError("Column type conflict with the existing table: " + ", ".join(conflicts))
    old_names = [f.name for f in old.fields]
    cols = [F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields]
    cols += [F.col(c) for c in df.columns if c not in old_names]
    return df.select(*cols)


def snapshot_overwrite(df: DataFrame, path: str, fmt: str = "parquet", sort_by: Sequence[str] = ()) -> DataFrame:
    """Replace all rows of a table; its schema may only grow.

    New columns are added, old columns absent from ``df`` stay as NULL, and a
    type conflict fails without touching the table. Readers see the old rows
    until all new ones are stored, also after a run that was stopped half-way.
    Returns the written rows' DataFrame as aligned (lazy).
    """
    aligned = align_to_existing(df, existing_schema(df.sparkSession, path, fmt))
    if sort_by:
        aligned = aligned.orderBy(*sort_by)
    if fmt == "parquet":
        add_rows(aligned, path)
    else:
        aligned.write.format(fmt).mode("overwrite").option("mergeSchema", "true").save(path)
    return aligned


def _rebalanced(df: DataFrame, cols: Sequence[str], files_per_partition: int | None) -> DataFrame:
    """Rows grouped for a partitioned write.

    By default the ``rebalance`` hint shuffles rows by the partition columns
    and lets adaptive execution split a heavy partition into chunks of the
    advisory size and merge light ones, so files are neither tiny nor huge
    and no task is handed a whole heavy month. ``files_per_partition`` asks
    for a fixed spread instead: a deterministic hash of the row picks one of
    that many writers, so a retried task re-creates the same files.
    """
    if files_per_partition:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        return df.repartition(*[F.col(c) for c in cols], spread)
    return df.hint("rebalance", *cols)


def partition_overwrite(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    files_per_partition: int | None = None,
) -> None:
    """Replace only the partitions present in ``df``; keep all others.

    The schema may grow; partitions that lack a column read it as NULL. Raises
    TypeError before anything is written when a column has another type in any
    stored partition.
    """
    old = existing_schema(df.sparkSession, path, fmt)
    aligned = _rebalanced(align_to_existing(df, old), partition_cols, files_per_partition)
    if fmt == "parquet":
        if old is not None and find_version(df.sparkSession, path) is None:
            raise ValueError(f"{path} holds partitions without versions; write them to another folder with this function first")
        add_rows(aligned, path, partition_cols)
    else:
        aligned.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").option("mergeSchema", "true").partitionBy(
            *partition_cols).save(path)


def land_dated(df: DataFrame, root: str, day_cols: Sequence[str] = ("year", "month", "day"),
               max_rows: int = BRONZE_BATCH_ROWS, replace_day: bool = False,
               files_per_day: int | None = None) -> None:
    """Land rows under ``year=/month=/day=`` folders in files of at most ``max_rows``.

    Appends by default: a second extract of the same day adds new files. With
    ``replace_day`` the days present are rewritten and other days are kept.
    """
    writer = _rebalanced(df, day_cols, files_per_day).write.option("maxRecordsPerFile", max_rows)
    if replace_day:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.partitionBy(*day_cols).parquet(root)


def plain_location(location: str) -> str:
    """A folder's location without a local scheme and final slashes, for comparing two."""
    return re.sub(r"^file:/+", "/", location).rstrip("/")


def publish(spark: SparkSession, database: str, table: str, path: str, location: str | None = None,
            fmt: str = "parquet", partitioned: bool = False) -> str:
    """Make a written table queryable as ``database.table``.

    Creates the database when needed, then points the external table at the
    newest version of ``path``. For a folder without versions it drops and
    re-creates the table; the data survives the drop, its columns are those of
    all files, and partitions are recovered from the folders. An existing
    database moves to ``location``.
    """
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        if plain_location(spark.catalog.getDatabase(database).locationUri) != plain_location(location):
            spark.sql(f"ALTER DATABASE `{database}` SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    version = find_version(spark, path) if fmt == "parquet" else None
    if version:
        publish_version(spark, name, path, version)
        return f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(f"{database}.{table}", path=path, source=fmt, mergeSchema="true")
    if partitioned:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return f"{database}.{table}"

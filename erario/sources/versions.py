"""Parquet tables that keep every complete version of themselves.

Layout of a table's folder::

    carga=<id>/part-*.parquet                 the rows of one write
    carga=<id>/ano=2025/mes=3/part-*.parquet  the same for a partitioned table
    _versions/00000007.json                   what version 7 consists of

A write stores its rows in a new folder and then adds a version file, which names
the table's columns with their types and the folders that hold its rows. Readers
take the newest version file. So a write that stops half-way changes nothing, new
rows appear all at once, and no file footer is read to learn the schema. A table of
many partitions costs a new version only the partitions that it replaces.

Older versions stay readable as long as their folders exist. Nothing here deletes
them: give the storage a rule for folders that no wanted version names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_COLUMN = "carga"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Version(NamedTuple):
    """``folders`` are relative to the table, e.g. ``carga=3f2a/ano=2025/mes=3``."""

    number: int
    schema: T.StructType
    partitioned_by: tuple[str, ...]
    folders: tuple[str, ...]


def _files(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and its path class."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _version_folder(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions, oldest first."""
    fs, hadoop_path = _files(spark, path)
    folder = hadoop_path(_version_folder(path))
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def find_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """A version by its number, by default the newest; None when there is none."""
    numbers = version_numbers(spark, path)
    if number is None and numbers:
        number = numbers[-1]
    if number not in numbers:
        return None
    fs, hadoop_path = _files(spark, path)
    stream = fs.open(hadoop_path(f"{_version_folder(path)}/{number:08d}.json"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    found = json.loads(text)
    return Version(number, T.StructType.fromJson(found["schema"]), tuple(found["partitioned_by"]), tuple(found["folders"]))


def _add_version(spark: SparkSession, path: str, schema: T.StructType, partitioned_by: Sequence[str], folders: Sequence[str], number: int) -> Version:
    """Make the folders the table's version ``number``. It becomes visible when the
    finished file gets its name; if another write took that name, this one fails."""
    fs, hadoop_path = _files(spark, path)
    content = {"schema": schema.jsonValue(), "partitioned_by": list(partitioned_by), "folders": list(folders)}
    draft = hadoop_path(f"{_version_folder(path)}/.{uuid.uuid4().hex}")
    final = hadoop_path(f"{_version_folder(path)}/{number:08d}.json")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(content), "utf-8"))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        fs.delete(draft, False)
        raise RuntimeError(f"Another write added version {number} to {path}")
    return Version(number, schema, tuple(partitioned_by), tuple(folders))


def _partition(folder: str) -> str:
    """The partition that a folder holds, e.g. ``ano=2025/mes=3``."""
    return folder.partition("/")[2]


def add_rows(df: DataFrame, path: str, partitioned_by: Sequence[str] = (), keep: Callable[[str], bool] | None = None) -> Version:
    """Store ``df`` as the next version.

    The rows of other partitions (``ano=2025/mes=3``) stay when ``keep`` accepts them, by
    default those that ``df`` has no rows for; an unpartitioned table is replaced whole.
    ``df`` must have all columns of the table, in order, with their types (see
    :func:`erario.sources.lake.align_to_existing`).
    """
    spark = df.sparkSession
    before = find_version(spark, path)
    if before and before.partitioned_by != tuple(partitioned_by):
        raise ValueError(f"{path} is partitioned by {list(before.partitioned_by)}, not by {list(partitioned_by)}")
    folder = f"{WRITE_COLUMN}={uuid.uuid4().hex[:16]}"
    df.write.partitionBy(*partitioned_by).parquet(f"{path.rstrip('/')}/{folder}")
    new = [folder]
    if partitioned_by:
        fs, hadoop_path = _files(spark, path)
        levels = "/".join(f"{c}=*" for c in partitioned_by)
        found = fs.globStatus(hadoop_path(f"{path.rstrip('/')}/{folder}/{levels}"))
        depth = len(partitioned_by) + 1
        new = ["/".join(s.getPath().toString().split("/")[-depth:]) for s in found]
    replaced = {_partition(f) for f in new}
    old = [f for f in before.folders if (keep or (lambda p: p not in replaced))(_partition(f))] if before and partitioned_by else []
    return _add_version(spark, path, df.schema, partitioned_by, old + new, before.number + 1 if before else 1)


def roll_back(spark: SparkSession, path: str, number: int) -> Version:
    """Make the stored rows of an older version the newest one. No row is written."""
    wanted, latest = find_version(spark, path, number), find_version(spark, path)
    if wanted is None or latest is None:
        raise ValueError(f"{path} has no version {number}")
    return _add_version(spark, path, wanted.schema, wanted.partitioned_by, wanted.folders, latest.number + 1)


def read_version(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The rows of a version. Columns that older files lack are NULL."""
    if not version.folders:
        return spark.createDataFrame([], version.schema)
    root = path.rstrip("/")
    rows = spark.read.schema(version.schema).option("basePath", root).parquet(*(f"{root}/{f}" for f in version.folders))
    return rows.select(*(F.col(f"`{c}`") for c in version.schema.names))


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_version(spark: SparkSession, name: str, path: str, version: Version) -> None:
    """Point the catalog table ``name`` at a version.

    An unpartitioned table whose columns stay only changes its location, in one step for
    its readers. Otherwise the table is created anew with the version's schema, so no
    file is opened, and gets the version's partitions, each at its own folder."""
    root = path.rstrip("/")
    columns = lambda schema: [(f.name, f.dataType) for f in schema.fields]
    if not version.partitioned_by and spark.catalog.tableExists(name):
        if columns(spark.table(name).schema) == columns(version.schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(f'{root}/{version.folders[0]}')}")
            return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in version.schema.fields)
    if not version.partitioned_by:
        spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet LOCATION {_quoted(f'{root}/{version.folders[0]}')}")
        return
    keys = ", ".join(f"`{c}`" for c in version.partitioned_by)
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY ({keys}) LOCATION {_quoted(root)}")
    if version.folders:
        unescaped = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName

        def spec(folder: str) -> str:
            values = [part.partition("=")[2] for part in _partition(folder).split("/")]
            texts = ["null" if v == _NO_VALUE else _quoted(unescaped(v)) for v in values]
            return f"PARTITION ({', '.join(f'`{c}` = {t}' for c, t in zip(version.partitioned_by, texts))}) LOCATION {_quoted(f'{root}/{folder}')}"

        spark.sql(f"ALTER TABLE {name} ADD {' '.join(map(spec, version.folders))}")

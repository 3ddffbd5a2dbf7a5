"""Versions of stored tables: what readers see, types over all partitions, roll-back, the catalog."""

from __future__ import annotations

import os
import tempfile

import pytest

from erario.sources import lake as lk
from erario.sources import versions as v


@pytest.fixture()
def path(scratch):
    return os.path.join(tempfile.mkdtemp(dir=scratch), "ta ble'é")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_type_conflict_with_any_month_fails_before_a_file_changes(spark, path):
    lk.partition_overwrite(spark.sql("select 1 as x, 1 as mes"), path, ["mes"])
    lk.partition_overwrite(spark.sql("select 2 as x, 7 as y, 2 as mes"), path, ["mes"])
    files = sorted(os.walk(path))
    with pytest.raises(TypeError, match="y: int -> string"):
        lk.partition_overwrite(spark.sql("select 3 as x, 'text' as y, 3 as mes"), path, ["mes"])
    with pytest.raises(TypeError, match="mes: int -> string"):
        lk.partition_overwrite(spark.sql("select 3 as x, '3' as mes"), path, ["mes"])
    assert sorted(os.walk(path)) == files
    assert lk.read_table(spark, path).columns == ["x", "mes", "y"]
    assert _rows(lk.read_table(spark, path)) == [(1, 1, None), (2, 2, 7)]


def test_every_version_stays_readable_and_can_come_back(spark, path):
    keys = ["ano", "uf"]
    lk.partition_overwrite(spark.sql("select * from values (1, 2024, 'a/b'), (2, null, ''), (3, 2025, 'it''s') as t(x, ano, uf)"), path, keys)
    lk.partition_overwrite(spark.sql("select * from values (20, cast(null as int), cast(null as string)), (30, 2025, 'it''s') as t(x, ano, uf)"), path, keys)
    # an empty text as partition value is stored as NULL, as in any partitioned folder
    first, second = [(1, 2024, "a/b"), (2, None, None), (3, 2025, "it's")], [(1, 2024, "a/b"), (20, None, None), (30, 2025, "it's")]
    read = lambda number=None: _rows(v.read_version(spark, path, v.find_version(spark, path, number)))
    assert (read(1), read(2), read()) == (first, second, second)
    assert v.roll_back(spark, path, 1).number == 3
    assert (read(1), read(2), read()) == (first, second, first)
    with pytest.raises(ValueError, match="no version 9"):
        v.roll_back(spark, path, 9)
    lk.publish(spark, "versions_db", "t", path)
    try:
        assert _rows(spark.table("versions_db.t").select("x", "ano", "uf")) == first
        assert spark.sql("select x from versions_db.t where ano = 2025").first()[0] == 3
    finally:
        spark.sql("DROP DATABASE IF EXISTS versions_db CASCADE")


def test_two_writers_cannot_both_add_a_version(spark, path):
    df = spark.sql("select 1 as x")
    version = v.add_rows(df, path)
    with pytest.raises(RuntimeError, match="Another write added version 1"):
        v._add_version(spark, path, version.schema, (), version.folders, 1)
    assert os.listdir(os.path.join(path, "_versions")) == ["00000001.json"] or all(n.endswith((".json", ".crc")) for n in os.listdir(os.path.join(path, "_versions")))


def test_reading_a_table_runs_no_job(spark, path):
    lk.partition_overwrite(spark.sql("select id as x, id % 3 as mes from range(9)"), path, ["mes"])
    lk.publish(spark, "jobless_db", "t", path)
    tracker = spark.sparkContext.statusTracker()
    try:
        spark.sparkContext.setJobGroup("reading", "opening tables")
        assert lk.read_table(spark, path).columns == spark.table("jobless_db.t").columns == ["x", "mes"]
        assert list(tracker.getJobIdsForGroup("reading")) == []
        lk.read_table(spark, path).count()
        assert len(tracker.getJobIdsForGroup("reading")) > 0
    finally:
        spark.sparkContext._jsc.clearJobGroup()
        spark.sql("DROP DATABASE IF EXISTS jobless_db CASCADE")


def test_empty_writes(spark, path):
    none = spark.sql("select 1 as x, 1 as mes").limit(0)
    lk.partition_overwrite(none, path, ["mes"])
    assert lk.read_table(spark, path).schema == none.schema and lk.read_table(spark, path).count() == 0
    lk.partition_overwrite(spark.sql("select 1 as x, 1 as mes"), path, ["mes"])
    lk.partition_overwrite(none, path, ["mes"])
    assert _rows(lk.read_table(spark, path)) == [(1, 1)]

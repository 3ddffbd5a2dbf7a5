"""Plan helpers: spreading under-split scans, broadcasting checked sides."""

from __future__ import annotations

from erario.operators.joins import bounded_broadcast, one_name_per_id
from erario.operators.partitioning import spread_thin_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_only_when_under_split(spark):
    thin = spark.range(100).coalesce(1)
    spread = spread_thin_input(thin, min_partitions=4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in spread.collect()) == list(range(100))
    wide = spark.range(100).repartition(8)
    assert spread_thin_input(wide, min_partitions=4) is wide


def test_spreading_does_not_sort_the_scan(spark):
    plan = _plan(spread_thin_input(spark.range(100).coalesce(1), min_partitions=4))
    assert "hashpartitioning" in plan and "RoundRobin" not in plan


def test_spreading_in_turn_gives_equal_parts(spark):
    spread = spread_thin_input(spark.range(100).coalesce(1), min_partitions=4, in_turn=True)
    parts = spread.rdd.glom().collect()
    assert [len(p) for p in parts] == [25] * 4 and sorted(r[0] for p in parts for r in p) == list(range(100))
    assert "RoundRobin" not in _plan(spread)


def test_broadcast_only_below_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k long, name string")
    joined = big.join(bounded_broadcast(small, max_rows=10), "k")
    assert "BroadcastHashJoin" in _plan(joined)
    not_small = spark.range(50).withColumnRenamed("id", "k").selectExpr("k", "'x' AS name")
    plain = bounded_broadcast(not_small, max_rows=10)
    assert "ResolvedHint" not in plain._jdf.queryExecution().analyzed().toString()


def test_one_name_per_id(spark):
    dim = spark.createDataFrame([(1, "A"), (1, "a"), (None, "X"), (2, None)], "id int, nome string")
    got = sorted(tuple(r) for r in one_name_per_id(dim, "id", "nome").collect())
    assert got == [(1, "a"), (2, None)]


def test_broadcast_bound_from_the_session(spark):
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, name string")
    big = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.erario.broadcast.maxRows", "2")
    try:
        side = bounded_broadcast(small)
        assert "ResolvedHint" not in side._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("spark.erario.broadcast.maxRows")
    assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small), "k"))

"""The command line entry."""

from __future__ import annotations

import os
import uuid

from erario.__main__ import main
from erario.sources import tables
from erario.sources.lake import land_dated


def test_list_and_report_to_parquet(spark, sf0001, scratch, capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily" in names and "top_agencies" in names and "silver_to_gold" in names
    out = os.path.join(scratch, "cli", uuid.uuid4().hex[:8])
    assert main(["semester_totals", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_daily_over_a_landed_bronze(spark, sf0001, scratch, capsys):
    root = os.path.join(scratch, "cli", uuid.uuid4().hex[:8])
    land_dated(tables.bronze(spark, sf0001), f"{root}/bronze")
    assert main(["daily", "--bronze", f"{root}/bronze", "--lake", f"{root}/lake"]) == 0
    assert "fact rows after the refresh" in capsys.readouterr().out
    assert spark.read.parquet(f"{root}/lake/gold/ft_despesas").count() > 0

"""Command line: run one job or report over a folder of tables.

    python -m erario list
    python -m erario top_agencies --tables /data/tables --show 20
    python -m erario monthly_totals_by_agency --tables /data/tables --out /data/out/monthly
    python -m erario daily --bronze /lake/bronze --lake /lake --run-date 2025-03-07

Reports are written as Parquet with ``--out`` (or printed with ``--show``).
The ``daily`` command runs the daily batch over a landed bronze folder and a
lake root. Spark settings come from ``spark-submit`` / ``spark-defaults``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from erario import run


def _reports() -> dict:
    out = {}
    for name, fn in inspect.getmembers(run, inspect.isfunction):
        if fn.__module__ == run.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    from erario.plans import jobs
    from erario.sources.bronze import read_landed
    from erario.sources.lake import Lake

    probe = spark.read.parquet(args.bronze)
    bronze = read_landed(spark, args.bronze, _text_days(probe.schema))
    fact = jobs.daily_batch_refresh(spark, bronze, Lake(args.lake), run_date=args.run_date)
    print(f"fact rows after the refresh: {fact.count()}")


def _text_days(schema):
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in ("year", "month", "day") else f for f in schema.fields]
    )


def main(argv: list[str] | None = None) -> int:
    reports = _reports()
    parser = argparse.ArgumentParser(prog="python -m erario", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="report or job name, 'daily' or 'list'")
    parser.add_argument("--tables", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--bronze", help="landed bronze root (daily)")
    parser.add_argument("--lake", help="lake root (daily)")
    parser.add_argument("--run-date", help="extraction day YYYY-MM-DD (daily; default: latest)")
    args = parser.parse_args(argv)

    if args.name == "list":
        print("\n".join(["daily", *sorted(reports)]))
        return 0
    spark = SparkSession.builder.appName(f"erario-{args.name}").getOrCreate()
    if args.name == "daily":
        if not (args.bronze and args.lake):
            parser.error("daily needs --bronze and --lake")
        _daily(spark, args)
        return 0
    if args.name not in reports:
        parser.error(f"unknown name {args.name!r}; try 'list'")
    if not args.tables:
        parser.error("--tables is required")
    df = reports[args.name](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

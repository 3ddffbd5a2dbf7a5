"""Ingestion jobs: CSV files -> staging table -> dated bronze.

``csv_to_staging`` checks every file of the input area, loads the accepted
ones into the staging table and returns the per-file report.
``staging_to_bronze`` lands a full extract of the staging table under the
extraction day's folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.config import business_today, checkpoint_dir, run_time
from erario.functions.names import staging_name
from erario.sources.bronze import day_parts
from erario.sources.csv_lines import INPUT_FOLDER, file_report, staging_rows
from erario.sources.lake import land_dated


# Staging name of the committed amount.
COMMITTED = staging_name("Valor Empenhado (R$)")


def append_parquet(path: str) -> Callable[[DataFrame], None]:
    """A staging sink that appends to a Parquet table at ``path``."""

    def write(rows: DataFrame) -> None:
        rows.write.mode("append").parquet(path)

    return write


def csv_to_staging(lines: DataFrame, write: Callable[[DataFrame], None],
                   loaded_at: dt.datetime | None = None, input_folder: str = INPUT_FOLDER,
                   amounts: Sequence[str] = ()) -> DataFrame:
    """Load the accepted CSV files into staging; returns the file report.

    ``lines`` are the input area's lines (see
    :func:`erario.sources.csv_files.csv_folder_lines`); ``write`` appends the
    staging rows, e.g. :func:`append_parquet` or a JDBC append. Rejected and
    ignored files are reported and left out; the others load whole. The columns
    in ``amounts`` (staging names, e.g. ``valor_empenhado_(r$)``) are stored as double,
    and a file with an unreadable one is rejected.
    """
    checkpoint_dir(lines.sparkSession)
    report = file_report(lines, input_folder, amounts).checkpoint()  # decides what loads, and is returned
    write(staging_rows(lines, loaded_at or run_time(), input_folder, amounts, report))
    return report


def numeric_amount_load(lines: DataFrame, staging_path: str, amount: str = COMMITTED, input_folder: str = INPUT_FOLDER) -> DataFrame:
    """Load the CSV files with one amount column as a number; returns the outcome of each.

    A file with an unreadable amount is rejected whole, and the others still load. Files
    that never load, whatever their amounts, are not listed. ``total_empenhado`` adds up
    what this run stored, NULL when a file brought no amount.
    """
    loaded_at = run_time()
    report = csv_to_staging(lines, append_parquet(staging_path), loaded_at, input_folder, [amount]).where(F.col("ilegiveis").isNotNull())
    staged = lines.sparkSession.read.parquet(staging_path).where(F.col("load_timestamp") == F.lit(loaded_at))
    totals = staged.groupBy("source_file_name").agg(F.sum(f"`{amount}`").alias("total_empenhado"))
    # Only files directly in the input folder load, so their base names are distinct.
    named = report.withColumn("source_file_name", F.substring_index("caminho", "/", -1))
    return named.join(totals, "source_file_name", "left").select("caminho", "status", "linhas", "ilegiveis", "total_empenhado")


def staging_to_bronze(staging: DataFrame, bronze_root: str, run_date: dt.date | str | None = None,
                      replace_day: bool = False) -> tuple[str, str, str]:
    """Land a full extract of the staging table as the ``run_date`` day.

    ``run_date`` defaults to today in the business time zone. Appends by
    default, as a repeated extraction does; ``replace_day`` rewrites the day.
    Returns the day's ``(year, month, day)`` folder texts.
    """
    y, m, d = day_parts(run_date or business_today())
    dated = staging.select(
        *[F.col(f"`{c}`") for c in staging.columns],
        F.lit(y).alias("year"), F.lit(m).alias("month"), F.lit(d).alias("day"),
    )
    land_dated(dated, bronze_root, replace_day=replace_day)
    return y, m, d

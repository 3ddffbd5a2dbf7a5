"""A folder of CSV files as byte lines, ready for the CSV file rules.

Files are read with the text source split on ``\n`` only, so large files are
divided among tasks like any splittable input, a line's bytes are kept
exactly (a final ``\r`` stays; no decoding happens), and nothing holds a
whole file. Exact line numbers come from the number of lines in each file
split: a small table of per-split counts gives each split its first line
number, so the lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.text import plain_path


def csv_folder_lines(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Lines of every file under ``folder`` as (caminho, linha, conteudo).

    ``caminho`` is the path below the folder's parent, so a file directly in
    ``.../entrada`` reads as ``entrada/<name>``; ``linha`` counts from 1.
    """
    root = folder.rstrip("/").removeprefix("file:")
    base = root.rsplit("/", 1)[-1]
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", str(recursive).lower())
        .text(root)
        .select(
            plain_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").cast("binary").alias("conteudo"),
        )
    )
    # lines of one split are read in order by one task, so their ids are consecutive
    splits = raw.groupBy("path", "block").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("first_line", F.coalesce(F.sum("n").over(before), F.lit(0)) + 1)
    caminho = F.concat(F.lit(base + "/"), F.substring_index(F.col("path"), root + "/", -1))
    return raw.join(splits.select("path", "block", "first_pos", "first_line"), ["path", "block"]).select(
        caminho.alias("caminho"),
        (F.col("first_line") + F.col("pos") - F.col("first_pos")).cast("int").alias("linha"),
        "conteudo",
    )


def csv_skip_bad_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the accepted CSV files under ``folder`` and the per-file report.

    Files that break the rules (field counts, unknown columns) are reported
    and left out whole; the other files still load.
    """
    from erario.sources.csv_lines import file_report, staging_rows

    lines = csv_folder_lines(spark, folder)
    area = folder.rstrip("/").rsplit("/", 1)[-1]
    return staging_rows(lines, input_folder=area), file_report(lines, area)


def csv_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every accepted ``*.csv`` directly in ``folder``, columns
    aligned by name across files (absent columns as NULL)."""
    return csv_skip_bad_files(spark, folder)[0]

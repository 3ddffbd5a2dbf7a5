"""Structured Streaming over landed bronze folders.

* :func:`start_silver_stream` cleans bronze files as they land and appends
  them to silver with the exactly-once file sink; progress lives in the
  checkpoint, so a restart resumes at the first unprocessed file.
* :func:`start_monthly_totals_stream` keeps committed and paid totals per
  (ano, mes, agency) in the streaming state store, with no watermark, so
  late rows still update old months. Every micro-batch writes the groups it
  changed (see :mod:`erario.streaming.changelog`);
  :func:`current_monthly_totals` reads the latest values of each group.
* :func:`start_day_summary_stream` counts the rows of every file load the same
  way; :func:`current_day_summary` sums them up per extraction day.
* :func:`start_late_postings_stream` appends every posting that lands more
  than three months after its period to a late-postings table, with no
  state.

All take the bronze root written by
:func:`erario.sources.lake.land_dated` (``year=/month=/day=`` folders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from erario.operators.cleaning import to_silver
from erario.plans.quality import late_rows
from erario.schema import BRONZE_DAY_COLUMNS
from erario.sources import lake as lk
from erario.sources.lake import SILVER_DB, SILVER_STREAM_TABLE, Lake
from erario.streaming.changelog import current_values, write_changes

TOTAL_KEYS = ["ano", "mes", "cd_orgao_superior"]
LOAD_KEYS = [*BRONZE_DAY_COLUMNS, "source_file_name", "load_timestamp"]


def bronze_stream(spark: SparkSession, bronze_root: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bronze files as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze_root)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_silver_stream(spark: SparkSession, bronze_root: str, schema: T.StructType, lake: Lake,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Clean arriving bronze rows (every day, no one-day restriction) and
    append them to silver; ``dt_processamento`` is the micro-batch time."""
    rows = bronze_stream(spark, bronze_root, schema, max_files_per_trigger)
    silver = to_silver(rows, processed_at=None)
    writer = (
        silver.writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake.silver_stream)
        .option("checkpointLocation", lake.state("silver"))
        .queryName(f"silver_{abs(hash(lake.root)) % 10**8}")
    )
    return _trigger(writer, available_now, interval).start()


def publish_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish the streamed silver by name and return its committed rows."""
    lk.publish(spark, SILVER_DB, SILVER_STREAM_TABLE, lake.silver_stream, lake.database_location(SILVER_DB))
    return spark.read.parquet(lake.silver_stream)


def start_late_postings_stream(spark: SparkSession, bronze_root: str, schema: T.StructType, lake: Lake,
                               limite: int = 3, max_files_per_trigger: int | None = None,
                               available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append every posting that lands more than ``limite`` months after its
    period to the late-postings table, exactly once (file sink), as bronze
    days arrive. Row-wise, so the stream keeps no state."""
    rows = bronze_stream(spark, bronze_root, schema, max_files_per_trigger)
    writer = (
        late_rows(rows, limite)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake.gold("lancamentos_atrasados"))
        .option("checkpointLocation", lake.state("late_postings"))
    )
    return _trigger(writer, available_now, interval).start()


def read_late_postings(spark: SparkSession, lake: Lake) -> DataFrame:
    """The committed rows of the late-postings table."""
    return spark.read.parquet(lake.gold("lancamentos_atrasados"))


def monthly_totals(silver: DataFrame) -> DataFrame:
    """Committed, paid and rows per (ano, mes, agency): exact sums."""
    return silver.groupBy(*TOTAL_KEYS).agg(
        F.sum("vl_empenhado_r").cast("decimal(28,2)").alias("total_empenhado"),
        F.sum("vl_pago_r").cast("decimal(28,2)").alias("total_pago"),
        F.count(F.lit(1)).alias("linhas"),
    )


def start_monthly_totals_stream(spark: SparkSession, bronze_root: str, schema: T.StructType, lake: Lake,
                                max_files_per_trigger: int | None = None, available_now: bool = True,
                                interval: str = "1 minute") -> StreamingQuery:
    """Running totals per (ano, mes, agency), updated as bronze rows land."""
    rows = bronze_stream(spark, bronze_root, schema, max_files_per_trigger)
    writer = (
        monthly_totals(to_silver(rows, processed_at=None))
        .writeStream.outputMode("update")
        .foreachBatch(write_changes(lake.gold("totais_mensais_log"), TOTAL_KEYS))
        .option("checkpointLocation", lake.state("monthly_totals"))
    )
    return _trigger(writer, available_now, interval).start()


def current_monthly_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """The latest totals of every (ano, mes, agency), NULL keys included."""
    return current_values(spark, lake.gold("totais_mensais_log"), TOTAL_KEYS)


def start_day_summary_stream(spark: SparkSession, bronze_root: str, schema: T.StructType, lake: Lake,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             interval: str = "1 minute") -> StreamingQuery:
    """Rows of every file load on each extraction day, updated as bronze rows land.

    The state holds one count per file load, not per row, and has no watermark, so late
    rows still count and distinct files stay exact when their rows come in several batches."""
    rows = bronze_stream(spark, bronze_root, schema, max_files_per_trigger)
    writer = (
        rows.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("linhas"))
        .writeStream.outputMode("update")
        .foreachBatch(write_changes(lake.gold("cargas_log"), LOAD_KEYS))
        .option("checkpointLocation", lake.state("day_summary"))
    )
    return _trigger(writer, available_now, interval).start()


def current_day_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows, files and loads of every extraction day that has landed so far."""
    return current_values(spark, lake.gold("cargas_log"), LOAD_KEYS).groupBy(*BRONZE_DAY_COLUMNS).agg(
        F.sum("linhas").alias("linhas"),
        F.count_distinct("source_file_name").alias("arquivos"),
        F.count_distinct("source_file_name", "load_timestamp").alias("cargas"),
    )

"""Reading the given tables of a folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.schema import GIVEN_GOLD_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder. Filters and projections applied later are
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "bronze_lancamentos")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "csv_linhas")


def gold_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, GIVEN_GOLD_TABLES["ft_despesas"])


def gold_dimension(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A gold dimension by its model name, e.g. ``dim_orgao``."""
    return read(spark, tables_dir, GIVEN_GOLD_TABLES[table])


def gold_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The fact and the four code dimensions under their model names."""
    return {model: read(spark, tables_dir, given) for model, given in GIVEN_GOLD_TABLES.items()}

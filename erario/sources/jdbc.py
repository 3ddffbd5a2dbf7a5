"""The relational staging table: append loaded rows, extract it for bronze.

Thin use of Spark's JDBC source and sink; the driver for the database must
be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per insert batch sent to the staging database.
INSERT_BATCH_ROWS = 1000


def append_staging(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   batch_size: int = INSERT_BATCH_ROWS) -> None:
    """Append rows to the staging table (created on first write). Not
    idempotent: loading a file twice stores its rows twice."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def extract_staging(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    split_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Every column of the staging table (a full dump).

    With ``split_column`` and its bounds the read is split into
    ``partitions`` parallel range queries instead of one.
    """
    props = dict(properties or {})
    if split_column is not None:
        return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions or 1, properties=props)
    return spark.read.jdbc(url, table, properties=props)

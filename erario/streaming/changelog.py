"""Results of a stateful stream as a table: the latest values of each group.

Every micro-batch adds the groups that it changed, so a batch writes no more than
it updated. After ``COMPACT_AFTER`` batches the table is reduced to one row per group,
so readers never meet a long log. A batch and the reduction that it causes become
visible together, as one version of the table (see :mod:`erario.sources.versions`); a
batch that the stream replays after a stop is recognised and skipped.

A stream that starts anew, without its checkpoint, needs a new table as well.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sources.versions import add_rows, find_version, read_version

BATCH = "batch_id"
COMPACT_AFTER = 20


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
    return newest.select(*keys, *(F.col(f"latest.{c}").alias(c) for c in values))


def write_changes(path: str, keys: Sequence[str], compact_after: int = COMPACT_AFTER) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the table at ``path`` current."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        stored = find_version(spark, path)
        batches = [int(f.rpartition("=")[2]) for f in stored.folders] if stored else []
        if batches and max(batches) >= batch_id:
            return  # replayed, but complete before the stop
        if len(batches) < compact_after:
            add_rows(updates.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])
            return
        log = read_version(spark, path, stored).unionByName(updates.withColumn(BATCH, F.lit(batch_id).cast("long")))
        add_rows(_latest(log, keys).withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH], keep=lambda partition: False)

    return write_batch


def current_values(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """One row per group: its keys and latest values. NULL keys form groups too."""
    stored = find_version(spark, path)
    if stored is None:
        raise ValueError(f"No batch has been written to {path} yet")
    return _latest(read_version(spark, path, stored), keys)

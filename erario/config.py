"""Where a job writes: the lake root and the checkpoint folder, read from the session.

On a cluster both must be shared storage. The lake root comes from the
``spark.erario.lake.root`` setting; without it, a folder ``erario-lake`` inside the
session's checkpoint directory (``spark.checkpoint.dir``) is used. Only a session
whose master is local, where one machine does everything, falls back to a fresh
temporary folder.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

LAKE_ROOT_SETTING = "spark.erario.lake.root"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Business time zone of the daily run (extraction days are São Paulo dates).
BUSINESS_TZ = ZoneInfo("America/Sao_Paulo")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured and re.fullmatch(r"local(\[.*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="erario-")
    if not configured:
        raise RuntimeError(
            f"No checkpoint folder: set {CHECKPOINT_SETTING} to a shared folder (HDFS, object store) "
            "before running jobs that cut lineage or keep streaming state."
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake (bronze, silver, gold, quarantine, stream state)."""
    root = spark.conf.get(LAKE_ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/erario-lake"


def new_lake(spark: SparkSession, label: str) -> str:
    """A fresh lake folder for one self-contained run of a job."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_time() -> dt.datetime:
    """One wall-clock instant (UTC) shared by every row a run writes."""
    return dt.datetime.now(dt.timezone.utc)


def business_today() -> dt.date:
    return dt.datetime.now(BUSINESS_TZ).date()

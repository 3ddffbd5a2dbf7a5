"""Exact duplicates: texts that are identical once white space is deleted.

Rows are grouped by a 128-bit hash of the normalised text. Inside every group
of two or more the texts themselves are compared (smallest against greatest,
which partial aggregates settle without moving a group to one task); a hash
shared by different texts is then split by the full text. Of equal texts the
row with the most code points stays, then the one with the smallest id.

Only ids, lengths and hashes are shuffled, never unique texts. One very large
group is pre-aggregated per task, and the join back to its rows is between two
stored tables, so Spark can split it.

Defined cases: a NULL text counts as empty, and all empty texts are equal. A
NULL id ranks after every other id. Of fully repeated rows one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.common import written
from erario.operators.joins import bounded_broadcast

# Hashes are about 50 bytes a row, so a broadcast stays near 10 MB.
MAX_BROADCAST_HASHES = 200_000


def _normalised() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]", "")


def _hashed(docs: DataFrame, content_hash: Callable[[Column], Column]) -> DataFrame:
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), _normalised().alias("plain")).withColumn(
        "hash", content_hash(F.col("plain")))


def copy_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    texts = _hashed(docs, content_hash)
    row = F.monotonically_increasing_id().alias("row")
    digest = F.sha2("plain", 256).alias("text_sha256")
    rows = written(texts.select("doc_id", "chars", "hash", F.lit("").alias("exact"), digest, row), "hashed-texts")

    mixed = _mixed_hashes(texts, rows)
    if mixed.limit(1).count():
        marked = texts.join(F.broadcast(mixed.withColumn("mixed", F.lit(True))), "hash", "left")
        exact = F.when(F.col("mixed"), F.col("plain")).otherwise("").alias("exact")
        rows = written(marked.select("doc_id", "chars", "hash", exact, digest, row), "hashed-texts")

    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.isnull("doc_id").alias("no_id"), "doc_id", "row"))
    groups = written(
        rows.groupBy("hash", "exact").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
        .where("group_size > 1")
        .select("hash", "exact", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")),
        "copy-groups",
    )
    alone = F.isnull("group_size")
    return rows.join(groups, ["hash", "exact"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def _mixed_hashes(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Hashes that different texts share; almost always none."""
    repeated = written(rows.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    return written(
        texts.join(bounded_broadcast(repeated, MAX_BROADCAST_HASHES), "hash", "left_semi")
        .groupBy("hash").agg(F.min("plain").alias("least"), F.max("plain").alias("greatest"))
        .where("least <> greatest").select("hash"),
        "mixed-hashes",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``copy_groups`` keeps.

    Rows that share both id and text are one document: one of them stays.
    """
    groups = written(copy_groups(docs).where("group_size > 1"), "grouped-copies")
    dropped = groups.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    also_kept = groups.where("kept").select("doc_id", "text_sha256")
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_sha256"] == b["text_sha256"])
    # A dropped row may be a repeat of the kept one, with the same id and text.
    twins = written(dropped.join(also_kept, same(dropped, also_kept), "left_semi"), "repeated-rows")
    gone = written(dropped.join(twins, same(dropped, twins), "left_anti"), "dropped-copies")
    out = _without(docs, gone)
    if not twins.limit(1).count():
        return out
    keys = twins.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    hit = docs["doc_id"].eqNullSafe(keys["_id"]) & (F.sha2(_normalised(), 256) == keys["_digest"])
    longest = F.max_by(F.struct(*(docs[c] for c in docs.columns)), F.length(F.coalesce(docs["text"], F.lit(""))))
    one_each = docs.join(keys, hit).groupBy("_id", "_digest").agg(longest.alias("_row")).select("_row.*")
    return _without(out, twins).unionByName(one_each)


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    keys = bounded_broadcast(gone.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")), MAX_BROADCAST_HASHES)
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_id"]) & (F.sha2(_normalised(), 256) == keys["_digest"]), "left_anti")

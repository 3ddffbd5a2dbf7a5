"""Benchmark items inside documents: size-partitioned MinHash containment search.

A document of 20,000 words and an item of 30 share almost nothing by Jaccard
similarity, so signatures of whole documents cannot find items in them. The
search is therefore one-sided. Items are partitioned by size, and each keeps
its bottom MinHash values: one more than the largest item of the partition may
miss at the wanted containment. A document that contains the item must hold
one of those shingles, wherever it stands, so no containment is lost. Every
candidate is then verified by exact containment of the word shingles.

The items' signatures are joined to the documents' shingles; Spark broadcasts
them when they are small and shuffles both sides when they are not. All steps
are built-in functions.

Defined cases: a NULL text counts as empty. Texts of fewer than five words have
no shingle: such documents hold nothing and such items are never found.
Repeated items are reported under each of their ids; an item whose id is NULL
is searched as well. Rows that share an id are judged by their own texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.common import written
from erario.operators.joins import bounded_broadcast

SHINGLE = 5
CONTAINMENT = 0.8
MAX_BROADCAST_IDS = 500_000


def _words(text: str) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " ")


def _shingles(text_words: Column, join: bool) -> Column:
    """Every run of five words, as text or as a 64-bit hash of it."""
    empty = F.array().cast("array<string>" if join else "array<bigint>")

    def runs(words: Column) -> Column:
        def one(i: Column) -> Column:
            run = [F.get(words, i + k) for k in range(SHINGLE)]
            return F.concat_ws(" ", *run) if join else F.xxhash64(*run)
        return F.when(F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), one)).otherwise(empty)

    # Bound as a lambda's argument, the word list is split once per row, not once per shingle.
    return F.get(F.transform(F.array(text_words), runs), 0)


def _signatures(items: DataFrame, containment: float) -> DataFrame:
    """(item, hash): the bottom MinHash values of each item, by size partition."""
    hashes = items.select("item", F.array_sort(F.array_distinct(_shingles(F.col("words"), join=False))).alias("hashes"))
    size = F.size("hashes")
    largest = F.pow(F.lit(2.0), F.floor(F.log2(size.cast("double"))) + 1) - 1
    keep = F.least(size, (F.floor((1 - containment) * largest + 1e-9) + 1).cast("int"))
    return hashes.where(size > 0).select("item", F.explode(F.slice("hashes", 1, keep)).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment): each document with each item of which it
    holds at least ``containment`` of the distinct five-word shingles."""
    items = written(
        benchmark.select("item_id", _words("text").alias("words")).withColumn("item", F.monotonically_increasing_id()), "items")
    signatures = written(_signatures(items, containment), "item-signatures")
    texts = docs.select("doc_id", _words("text").alias("words"))
    found = texts.select("doc_id", F.explode(_shingles(F.col("words"), join=False)).alias("hash")).join(signatures, "hash")
    candidates = written(found.select("doc_id", "item").distinct(), "item-candidates")

    ids = bounded_broadcast(candidates.select(F.col("doc_id").alias("_id")).distinct(), MAX_BROADCAST_IDS)
    narrow = docs.select("doc_id", "text")
    suspects = narrow.join(ids, narrow["doc_id"].eqNullSafe(ids["_id"]), "left_semi").select(
        "doc_id", _shingles(_words("text"), join=True).alias("shingles"))
    pairs = suspects.join(candidates.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    wanted = items.select("item", "item_id", F.array_distinct(_shingles(F.col("words"), join=True)).alias("wanted"))
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    return (
        pairs.join(wanted, "item")
        .select("doc_id", "item_id", share.alias("containment"))
        .where(F.col("containment") >= containment)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item. If rows
    share an id and one of them holds an item, all of them go."""
    found = written(contained_items(docs, benchmark, containment).select(F.col("doc_id").alias("_id")).distinct(), "contaminated")
    found = bounded_broadcast(found, MAX_BROADCAST_IDS)
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left_anti")

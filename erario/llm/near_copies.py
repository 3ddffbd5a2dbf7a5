"""Near-duplicate documents by Order MinHash and banded alignment.

Each text becomes its five-word shingles, labelled by occurrence (the second
"a b c d e" differs from the first). A sketch takes the ``PICKS`` smallest of
them under its own hash and keeps their order in the text, so two texts share
a sketch more often the fewer edits turn one into the other, not merely when
they hold the same words.

Texts that share a sketch form a bucket. A pair is linked when a banded alignment
of the shingles keeps enough of them in order: matches / (all shingles of both -
matches) >= ``SIMILARITY``. Connected links form a class, and no link between two
texts of a bucket is lost:

1. Every member is compared with the bucket's hub (the member whose sketches are
   shared most, which for a family of edited copies is the original) and with a
   leader drawn anew for each sketch. That joins most of a large family.
2. Members that are still in different classes are compared with each other, in
   blocks of bounded size. Lengths and counts of shingles rule out most of these
   pairs exactly, before any alignment.

Texts with the same words in the same order, whatever their white space and
case, are one node from the start, so plain copies cost nothing.

Defined cases: a NULL text counts as empty, and all empty texts are one class.
Texts under five words match only the same words. Rows that share an id are
judged by their own texts; a NULL id ranks after every other id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import WordTable, kept_in_worker, text_pieces, written
from erario.operators.graph import connected_components
from erario.operators.joins import bounded_broadcast

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
PICKS = 3
MAX_BROADCAST_IDS = 500_000
BLOCK_TEXTS, BLOCK_BYTES = 500, 16 << 20  # about the most of a bucket that one side of a block holds
BINS = 128

_FACTORS = (np.random.default_rng(20).integers(1 << 62, 1 << 63, size=SKETCHES + SHINGLE, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every five words in a row; of all words where there are fewer."""
    n = len(words) - SHINGLE + 1
    if n < 1:
        return _mixed(np.atleast_1d((words * _FACTORS[: len(words)]).sum(dtype=np.uint64)))
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total += words[k:k + n] * _FACTORS[k]
    return _mixed(total)


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value stood before its place."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return np.zeros(len(values), np.uint64)
    place = np.arange(len(values))
    out = np.empty(len(values), np.uint64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per sketch: its smallest labelled shingles in text order."""
    labelled = _mixed(shingles + occurrences(shingles) * np.uint64(0x9E3779B97F4A7C15))
    keys = np.empty(SKETCHES, np.uint64)
    for j in range(SKETCHES):
        ranks = labelled * _FACTORS[SHINGLE + j]
        picks = np.sort(np.argpartition(ranks, PICKS)[:PICKS]) if len(ranks) > PICKS else np.arange(len(ranks))
        keys[j] = (labelled[picks] * _FACTORS[: len(picks)]).sum(dtype=np.uint64)
    return _mixed(keys).view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether an alignment keeps enough shingles of both texts in order.

    Texts this similar cannot be shifted against each other by more shingles
    than they may miss, so only matches inside that band count. Pairing the n-th
    occurrences of a shingle is quick and exact unless shingles repeat; if they
    do and that pairing falls short, every match inside the band is tried.
    """
    if min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    needed = int(np.ceil(similarity / (1 + similarity) * (len(a) + len(b)) - 1e-9))
    nth_a, nth_b = occurrences(a), occurrences(b)
    label = lambda x, nth: (x.astype(np.uint64) << np.uint64(32)) | nth
    _, at_a, at_b = np.intersect1d(label(a, nth_a), label(b, nth_b), assume_unique=True, return_indices=True)
    if len(at_a) < needed:
        return False
    band = max(len(a), len(b)) - needed
    inside = np.abs(at_a - at_b) <= band
    if inside.sum() >= needed and _longest_rise(at_b[inside][np.argsort(at_a[inside])]) >= needed:
        return True
    return bool(nth_a.any() or nth_b.any()) and _banded_matches(a, b, band) >= needed


def _banded_matches(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Most equal places that an alignment shifted by at most ``band`` keeps in order."""
    best = np.zeros(len(b) + 1, np.int32)  # with the first so many places of b
    for i, x in enumerate(a):
        low, high = max(0, i - band), min(len(b), i + band + 1)
        row = np.maximum(best[low + 1:high + 1], best[low:high] + (b[low:high] == x))
        np.maximum.accumulate(row, out=best[low + 1:high + 1])
    return int(best.max())


def _longest_rise(path: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if (path[1:] > path[:-1]).all():
        return len(path)
    from bisect import bisect_left

    ends: list[int] = []
    for x in path.tolist():
        at = bisect_left(ends, x)
        ends[at:at + 1] = [x]
    return len(ends)


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = kept_in_worker("word hashes", None, lambda: WordTable(lambda words: [xxhash.xxh3_64_intdigest(w) for w in words]))
    for batch in text_pieces(batches):
        texts = [(t or "").lower().split() for t in batch.column("text").to_pylist()]
        of = table.of(texts)
        same, keys, packed = [], [], []
        for words in texts:
            shingles = shingle_hashes(np.fromiter(map(of, words), np.uint64, len(words)))
            same.append(xxhash.xxh3_128_digest(" ".join(words)))
            keys.append(order_sketches(shingles))
            packed.append((shingles >> np.uint64(32)).astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
            names=["doc_id", "same", "sketches", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = [aligned(np.frombuffer(a.as_py(), "<u4"), np.frombuffer(b.as_py(), "<u4"))
                 for a, b in zip(batch.column("shingles_u"), batch.column("shingles_v"))]
        yield batch.select(["u", "v"]).filter(pa.array(close, pa.bool_()))


def unlinked_matches(
    texts: list[np.ndarray], classes: np.ndarray, sides: np.ndarray | None, sketches: np.ndarray, sketch: int
) -> Iterator[tuple[int, int]]:
    """Pairs of classes that hold similar texts, as far as they are needed to connect the classes.

    All texts are compared with each other, or only those of different ``sides``. Pairs
    that share an earlier sketch are left to its bucket."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(lengths, kind="stable")
    texts, classes, sketches, lengths = [texts[i] for i in order], classes[order], sketches[order], lengths[order]
    sides = np.arange(len(texts)) if sides is None else sides[order]
    counts = np.stack([np.bincount(t % BINS, minlength=BINS) for t in texts]).astype(np.float32)
    joined, ones = classes.copy(), np.ones(BINS, np.float32)
    ends = np.searchsorted(lengths, lengths / SIMILARITY * (1 + 1e-9), side="right")
    for i, end in enumerate(ends):
        later = np.arange(i + 1, end)
        later = later[(joined[later] != joined[i]) & (sides[later] != sides[i])]
        if not len(later):
            continue
        # Texts keep at most the shingles in order that they have in common, and at most so many are in common.
        common = np.minimum(counts[later], counts[i]) @ ones
        later = later[common >= SIMILARITY / (1 + SIMILARITY) * (lengths[later] + lengths[i]) * (1 - 1e-5)]
        later = later[~(sketches[later, :sketch] == sketches[i, :sketch]).any(axis=1)]
        for k in later:
            if joined[k] != joined[i] and aligned(texts[i], texts[k]):
                yield int(classes[i]), int(classes[k])
                joined[joined == joined[k]] = joined[i]


def _compare_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    sketch, _, i, j = (k.as_py() for k in key)
    texts = [np.frombuffer(t.as_py(), "<u4") for t in block.column("shingles")]
    sketches = block.column("sketches").combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    sides = None if i == j else block.column("block").to_numpy()
    found = list(unlinked_matches(texts, block.column("class").to_numpy(), sides, sketches, sketch))
    return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})


def _buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of every bucket of two or more (sketch, key, node), and each bucket's
    centres: its hub and its leader."""
    sketched = nodes.select("node", F.posexplode("sketches").alias("sketch", "key"))
    sizes = written(sketched.groupBy("sketch", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    members = written(sketched.join(sizes, ["sketch", "key"]), "bucket-members")
    shared = written(members.groupBy("node").agg(F.sum("n").alias("shared")), "shared-sketches")
    drawn = F.struct(F.xxhash64("node", "sketch").alias("draw"), "node")
    chosen = written(
        members.join(shared, "node").groupBy("sketch", "key")
        .agg(F.max(F.struct("shared", "node")).alias("hub"), F.max(drawn).alias("leader"))
        .select("sketch", "key", F.array_distinct(F.array("hub.node", "leader.node")).alias("centres")),
        "bucket-centres",
    )
    return members, chosen


def _centre_pairs(members: DataFrame, chosen: DataFrame) -> DataFrame:
    """(u, v) with u < v: members of a bucket with its centres."""
    return (
        members.join(chosen, ["sketch", "key"]).select("node", F.explode("centres").alias("centre")).where("node <> centre")
        .select(F.least("node", "centre").alias("u"), F.greatest("node", "centre").alias("v")).distinct()
    )


def _links_between_classes(members: DataFrame, chosen: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(u, v): classes that similar texts of a bucket connect, other than its centres, which were compared with all."""
    size = texts.select(F.col("row").alias("node"), F.length("shingles").alias("bytes"))
    others = members.where("n > 2").join(chosen, ["sketch", "key"]).where("not array_contains(centres, node)").select("sketch", "key", "node")
    others = written(
        others.join(classes, "node", "left").join(size, "node")
        .select("sketch", "key", "node", "bytes", F.coalesce("component", "node").alias("class")), "bucket-classes")
    split = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES, F.lit(1))).cast("int")
    mixed = written(
        others.groupBy("sketch", "key").agg(split.alias("blocks"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low < high").select("sketch", "key", "blocks"), "mixed-buckets")
    placed = (
        others.join(mixed, ["sketch", "key"]).withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
        .join(texts.select(F.col("row").alias("node"), "sketches", "shingles"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("sketch", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "class", "sketches", "shingles")
    )
    return placed.groupBy("sketch", "key", "i", "j").applyInArrow(_compare_block, "u long, v long").distinct()


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest doc_id of the class), ``class_size``
    and ``kept`` (true for one row of each class) of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = written(
        docs.select("doc_id", "text").mapInArrow(_read_texts, f"doc_id {kind}, same binary, sketches array<long>, shingles binary")
        .withColumn("row", F.monotonically_increasing_id()), "sketched-texts")
    first = texts.groupBy("same").agg(F.min("row").alias("node"))
    rows = written(texts.select("row", "doc_id", "same").join(written(first, "distinct-texts"), "same").drop("same"), "text-nodes")
    nodes = texts.join(rows.where("row = node").select("row"), "row", "left_semi").select(F.col("row").alias("node"), "sketches")
    members, chosen = _buckets(nodes)
    pairs = written(_centre_pairs(members, chosen), "near-copy-pairs")

    involved = pairs.select(F.explode(F.array("u", "v")).alias("row")).distinct()
    held = written(texts.select("row", "shingles").join(bounded_broadcast(involved, MAX_BROADCAST_IDS), "row", "left_semi"), "compared-texts")
    side = lambda name: held.select(F.col("row").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    links = written(pairs.join(side("u"), "u").join(side("v"), "v").mapInArrow(_verify, "u long, v long"), "near-copy-links")

    # Stored, so that Spark knows its size and can split the rows of one very large group of copies.
    classes = written(connected_components(links).withColumnRenamed("vertex", "node"), "near-copy-components")
    more = written(_links_between_classes(members, chosen, classes, texts), "near-copy-class-links")
    merged = written(connected_components(more).select(F.col("vertex").alias("class"), F.col("component").alias("merged")), "merged-classes")
    labelled = written(
        rows.join(classes, "node", "left").select("row", "doc_id", F.coalesce("component", "node").alias("class"))
        .join(merged, "class", "left").select("row", "doc_id", F.coalesce("merged", "class").alias("class")), "near-copy-rows")
    best = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("best")
    groups = written(
        labelled.groupBy("class").agg(F.count(F.lit(1)).alias("class_size"), best)
        .select("class", "class_size", F.col("best.doc_id").alias("class_id"), F.col("best.row").alias("kept_row")), "near-copy-classes")
    return labelled.join(groups, "class").select(
        "doc_id", "class_id", "class_size", (F.col("row") == F.col("kept_row")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without the documents of a class other
    than its kept one. Rows that share an id are one document."""
    classes = written(near_copy_classes(docs).where("class_size > 1"), "near-copies")
    stay = classes.where("kept").select(F.col("doc_id").alias("_id"))
    gone = classes.where("not kept").select(F.col("doc_id").alias("_id")).distinct().exceptAll(stay.distinct())
    gone = bounded_broadcast(written(gone, "dropped-near-copies"), MAX_BROADCAST_IDS)
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]), "left_anti")

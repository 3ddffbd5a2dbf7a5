"""Exact top-k search by inner product over vector-approximation files.

Vectors become integers and are stored in blocks. Beside the exact components a
block holds one byte for each: the cell it falls into, on a grid that the block
lays over the range of every dimension. A search scans the cells first, which
bounds the score that each vector can reach, and reads exact vectors in the order
of these bounds until no other one can enter the ``k`` best.

Queries are taken in groups of bounded size, and each group is compared with all
blocks. A task keeps only the ``k`` best of each query, so neither a dense cluster
nor many equal vectors make its result larger; a window then ranks what the tasks
found.

Defined cases: vectors that are null or hold a null or non-finite component take no
part (see ``vectors.integer_rows``), nor do rows without an id. Missing components
of shorter vectors count as 0. Equal scores go to the smaller id. Rows that share an
id are never each other's result; if they are queries, each is answered by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from erario.llm.common import shared_folder, written
from erario.llm.vectors import integer_rows, widened

SCALE = 256
CELLS = 256
BLOCK = 4096  # vectors
QUERIES_AT_ONCE = 65_536  # sent to every task: about 17 MB of 64 components
COMPARED = 512  # queries held against a block in one go
READ = 1 << 15  # exact vectors read in one go
NONE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
FOUND = "query long, query_id long, vec_id long, score long"


def _packed(scale: int):
    """Arrow batches to blocks of vectors: ids, grid, cells and exact components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                places, exact = integer_rows(part.column("embedding"), scale)
                if not len(places):
                    continue
                low = exact.min(axis=0)
                step = (exact.max(axis=0).astype(np.int64) - low) // CELLS + 1
                cells = ((exact.astype(np.int64) - low) // step).astype(np.uint8)
                yield pa.RecordBatch.from_pylist([{
                    "ids": part.column("vec_id").to_numpy()[places].astype("<i8").tobytes(), "low": low.astype("<i8").tobytes(),
                    "step": step.astype("<i8").tobytes(), "cells": cells.tobytes(), "exact": exact.astype("<i4").tobytes()}], _BLOCKS)

    return run


_BLOCKS = pa.schema([(name, pa.binary()) for name in ("ids", "low", "step", "cells", "exact")])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows, exactly: in floats where these hold every sum."""
    size = lambda x: float(np.abs(x).max(initial=0)) + 1
    largest = 2 * max(1, a.shape[1]) * size(a) * size(b)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class Best:
    """The ``k`` best scores so far of some queries, in order, with the ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), NO_ID)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        n, k = self.scores.shape
        query = np.concatenate([np.repeat(np.arange(n), k), query])
        scores, ids = np.concatenate([self.scores.ravel(), scores]), np.concatenate([self.ids.ravel(), ids])
        order = np.lexsort((ids, ~scores, query))  # ~x falls as x rises, without overflow
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, np.arange(n))[query]
        order = order[rank < k]
        self.scores, self.ids = scores[order].reshape(n, k), ids[order].reshape(n, k)


def search_block(best: Best, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, low: np.ndarray, step: np.ndarray,
                 cells: np.ndarray, exact: np.ndarray) -> int:
    """Improve ``best`` with the vectors of a block; gives the number of exact vectors read."""
    corner = low + cells * step
    bound = _products(queries, corner)
    bound += (np.maximum(queries, 0) @ (step - 1)).astype(bound.dtype)[:, None]
    least = -np.inf if bound.dtype.kind == "f" else NONE
    own = np.flatnonzero(np.isin(ids, query_ids))
    bound[:, own] = np.where(query_ids[:, None] == ids[own], least, bound[:, own])
    read = 0

    def take(rows: np.ndarray, columns: np.ndarray) -> None:
        nonlocal read
        read += len(rows)
        best.add(rows, ids[columns], np.einsum("ij,ij->i", queries[rows].astype(np.int64), exact[columns].astype(np.int64)))
        bound[rows, columns] = least

    k = min(best.scores.shape[1], len(ids))
    new = np.flatnonzero(best.scores[:, -1] == NONE)
    if len(new):  # the k greatest bounds of each query come first
        columns = np.argpartition(bound[new], len(ids) - k, axis=1)[:, len(ids) - k:]
        rows, columns = np.repeat(new, k), columns.ravel()
        real = bound[rows, columns] > least
        take(rows[real], columns[real])
    rows, columns = np.nonzero((bound >= best.scores[:, -1:]) & (bound > least))
    order = np.argsort(-bound[rows, columns], kind="stable")
    while len(order):
        now, order = order[:READ], order[READ:]
        take(rows[now], columns[now])
        order = order[bound[rows[order], columns[order]] >= best.scores[rows[order], -1]]
    return read


def _matrix(data: bytes, kind: str, rows: int) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(rows, -1)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors
    with the greatest inner product, for every row of ``vectors`` where ``queries`` holds.

    ``vectors`` has vec_id and embedding; components count as floor(``scale`` * x)."""
    spark = vectors.sparkSession
    known = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    schema = "ids binary, low binary, step binary, cells binary, exact binary"
    blocks = written(known.mapInArrow(_packed(scale), schema), "vector-blocks")
    asked = written(known.where(queries).mapInArrow(_packed(scale), schema).select("ids", "exact"), "query-blocks")
    folder, groups = shared_folder(vectors, "nearest"), 0
    for ids, rows in _groups(asked):
        sent = spark.sparkContext.broadcast((ids, rows))
        found = blocks.mapInArrow(_search(sent, k), FOUND)
        order = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(f"{folder}/group={groups}")
        sent.unpersist()
        groups += 1
    if not groups:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(*(f"{folder}/group={g}" for g in range(groups)))


def _groups(asked: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, in groups that the driver and a task can hold."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def united() -> tuple[np.ndarray, np.ndarray]:
        width = max(x.shape[1] for _, x in held)
        return np.concatenate([i for i, _ in held]), np.concatenate([widened(x, width) for _, x in held])

    for row in asked.toLocalIterator():
        ids = np.frombuffer(row["ids"], "<i8")
        held.append((ids, _matrix(row["exact"], "<i4", len(ids))))
        if sum(len(i) for i, _ in held) > QUERIES_AT_ONCE - BLOCK:
            yield united()
            held = []
    if held:
        yield united()


def _search(sent, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        parts = [slice(i, i + COMPARED) for i in range(0, len(queries), COMPARED)]
        best = [Best(len(query_ids[p]), k) for p in parts]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in _BLOCKS.names}
                ids = np.frombuffer(row["ids"], "<i8")
                low, step = (np.frombuffer(row[name], "<i8") for name in ("low", "step"))
                cells, exact = _matrix(row["cells"], "u1", len(ids)), _matrix(row["exact"], "<i4", len(ids))
                width = min(exact.shape[1], queries.shape[1])  # beyond it one side is 0
                for p, b in zip(parts, best):
                    search_block(b, queries[p, :width], query_ids[p], ids, low[:width], step[:width], cells[:, :width], exact[:, :width])
        for p, b in zip(parts, best):
            rows, columns = np.nonzero(b.scores != NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(p.start + rows), pa.array(query_ids[p][rows]), pa.array(b.ids[rows, columns]), pa.array(b.scores[rows, columns])],
                names=["query", "query_id", "vec_id", "score"])

    return run

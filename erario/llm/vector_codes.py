"""Product quantisation of vectors with exact integer arithmetic.

Each vector becomes integers and is cut into equal consecutive parts, and each part
is coded by its nearest entry in a codebook of that part position. The codebooks
start from the vectors with the smallest ids and are refined in a fixed number of
rounds: assign every part, then move each entry to the mean of its parts.

Distances come from dictionaries. The integers of one dimension take few different
values, so a batch lists them once, tabulates their squared differences to the entries
of the codebook, and adds up table rows picked by dictionary code, one per dimension.
No difference is squared twice, and every distance is exact.

Only the codebooks (``PARTS`` x ``ENTRIES`` rows) pass through the driver. Tasks send
one sum per entry and dimension.

Defined cases: vectors that are null or hold a null or non-finite component are left
out (see ``vectors.integer_rows``). Shorter vectors are filled up with zeros, as are
all when the parts would not be equal. With fewer vectors than entries the codebooks
are smaller. Equal ids are ordered by their vectors, and NULL ids come last. Ties of
distance go to the lower entry; an entry without parts stays where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import written
from erario.llm.vectors import integer_rows, widened

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
AT_ONCE = 1024  # vectors whose distances to all entries of a part are held together


def _integers(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = integer_rows(batch.column("embedding"), scale)
            kept = batch.select(["vec_id", "label"]).take(pa.array(places))
            yield kept.append_column("vector", pa.array([r.tobytes() for r in rows.astype("<i4")], pa.binary()))

    return run


def _rows(column: pa.BinaryArray, width: int) -> np.ndarray:
    """The stored integers as a matrix with ``width`` columns."""
    rows = [np.frombuffer(v, "<i4") for v in column.to_pylist()]
    if any(len(r) != width for r in rows):
        rows = [np.pad(r, (0, width - len(r))) for r in rows]
    return np.stack(rows) if rows else np.zeros((0, width), "<i4")


def dictionary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct integers in order, and the place of each value among them."""
    low = int(values.min(initial=0))
    span = int(values.max(initial=0)) - low + 1
    if span > 64 * len(values) + 4096:  # too sparse to mark
        return np.unique(values, return_inverse=True)
    seen = np.zeros(span, bool)
    seen[values - low] = True
    return np.flatnonzero(seen) + low, (np.cumsum(seen) - 1)[values - low]


def nearest_entries(rows: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for every row, the lower index on ties."""
    listed = [dictionary(rows[:, d]) for d in range(rows.shape[1])]
    largest = max([int(np.abs(values).max(initial=0)) for values, _ in listed], default=0) + int(np.abs(codebook).max(initial=0))
    kind = np.int32 if rows.shape[1] * largest**2 < 2**31 else np.int64
    tables = [((values[:, None] - codebook[None, :, d]) ** 2).astype(kind) for d, (values, _) in enumerate(listed)]
    best, error = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    picked = np.empty((AT_ONCE, len(codebook)), kind)
    for start in range(0, len(rows), AT_ONCE):
        now = slice(start, min(start + AT_ONCE, len(rows)))
        size = now.stop - start
        total = np.zeros((size, len(codebook)), kind)
        for table, (_, codes) in zip(tables, listed):
            total += np.take(table, codes[now], axis=0, out=picked[:size], mode="clip")
        best[now] = total.argmin(axis=1)
        error[now] = total[np.arange(size), best[now]]
    return best, error


def _sums(sent, width: int):
    """Per task: number and sum of the parts nearest to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = sent.value
        parts, entries, size = books.shape
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            rows = _rows(batch.column("vector"), width)
            for p in range(parts):
                own = rows[:, p * size:(p + 1) * size]
                best, _ = nearest_entries(own, books[p])
                order = np.argsort(best, kind="stable")
                used, first = np.unique(best[order], return_index=True)
                if len(used):
                    total[p, used] += np.add.reduceat(own[order].astype(np.int64), first, axis=0)
                    count[p] += np.bincount(best, minlength=entries)
        p, e = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p.astype(np.int32)), pa.array(e.astype(np.int32)), pa.array(count[p, e]), *(pa.array(total[p, e, d]) for d in range(size))],
            names=["part", "entry", "n", *(f"s{d}" for d in range(size))])

    return run


def fit_codebooks(stored: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of the stored vectors."""
    context, size = stored.sparkSession.sparkContext, width // parts
    first = stored.orderBy(F.isnull("vec_id"), "vec_id", "vector").limit(entries).select("vector").toArrow()
    books = _rows(first["vector"].combine_chunks(), width).astype(np.int64).reshape(len(first), parts, size).swapaxes(0, 1)
    names = [f"s{d}" for d in range(size)]
    for _ in range(rounds):
        sent = context.broadcast(books)
        sums = stored.mapInArrow(_sums(sent, width), ", ".join(["part int, entry int, n long", *(f"{s} long" for s in names)]))
        books = books.copy()
        for r in sums.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ("n", *names))).collect():
            books[r["part"], r["entry"]] = [r[s] // r["n"] for s in names]
        sent.unpersist()
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, and the codebooks that decode them.

    ``vectors`` has vec_id, embedding and label. Rows are ``vec_id``, ``label``, ``code``
    (two hex digits per part; more where a codebook has over 256 entries) and ``error``,
    the squared distance between the vector and what its code stands for."""
    types = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    kept = f"vec_id {types['vec_id']}, label {types['label']}"
    stored = written(vectors.select("vec_id", "label", "embedding").mapInArrow(_integers(scale), f"{kept}, vector binary"), "integer-vectors")
    longest = stored.agg(F.max(F.length("vector"))).first()[0] or 0
    width = -(-longest // 4 // parts) * parts
    books = fit_codebooks(stored, width, parts, entries, rounds)
    sent, size = stored.sparkSession.sparkContext.broadcast(books), width // parts
    digits = max(2, len(f"{entries - 1:x}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column("vector"), width)
            found = [nearest_entries(rows[:, p * size:(p + 1) * size], sent.value[p]) for p in range(parts)]
            codes = ["".join(f"{i:0{digits}x}" for i in row) for row in zip(*(best.tolist() for best, _ in found))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(sum(error for _, error in found))],
                names=["vec_id", "label", "code", "error"])

    return written(stored.mapInArrow(run, f"{kept}, code string, error long"), "vector-codes"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the sum of errors over all rows with the same label, NULLs together."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, codes["label"].eqNullSafe(sums["_label"])).drop("_label")

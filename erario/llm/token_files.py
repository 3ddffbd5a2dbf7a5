"""Token ids as flat binary files with 64-bit document offsets.

Documents are range-partitioned and sorted by id, and each partition writes

* ``<part>.ids``: the ids of its documents one after another, little-endian
  unsigned integers of 16 bits (32 where the vocabulary needs them), each
  document closed by the end id;
* ``<part>.docs``: the document ids, then one more offset than documents, both
  as little-endian signed 64-bit integers. Offsets count from the part's start.

The manifest has a row per part with its file names and its base: the prefix
sum of the ids in all parts before it, so base plus offset is a document's
place in the whole corpus. Every attempt of a task writes files of its own
name, and the manifest names those of the attempt that counted.

Defined cases: a NULL text counts as empty and gives only the end id. Rows that
share an id are all written, ordered by text. A NULL id sorts first and is
stored as the least 64-bit integer. An empty table gives no part.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from erario.llm.common import kept_in_worker, text_pieces, written
from erario.llm.tokenizers_by_word import WordEncoder, load_tokenizer, packed

NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text into ``folder`` (a new folder on shared storage) and return the manifest."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    code = "H" if max(load_tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "I"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker("token ids", (code, definition), lambda: WordEncoder(definition, packed(code)))
        end = packed(code)([end_id])
        width, name = len(end), f"part-{uuid.uuid4().hex}"
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in text_pieces(batches):
                rows = [b"".join(words) + end for words in encoder.texts([t or "" for t in batch.column("text").to_pylist()])]
                out.write(b"".join(rows))
                ids.append(batch.column("doc_id").fill_null(int(NO_ID)).to_numpy().astype("<i8"))
                sizes.append(np.fromiter((len(r) // width for r in rows), dtype="<i8", count=len(rows)))
        if not ids:
            return
        offsets = np.concatenate([np.zeros(1, "<i8"), np.cumsum(np.concatenate(sizes), dtype="<i8")])
        with store.open_output_stream(f"{path}/{name}.docs") as out:
            out.write(np.concatenate(ids).tobytes() + offsets.tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "file": f"{folder}/{name}", "bits": 8 * width,
            "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1]),
        }], schema=pa.schema([("part", pa.int32()), ("file", pa.string()), ("bits", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = written(ordered.mapInArrow(run, "part int, file string, bits int, n_docs long, n_tokens long"), "token-parts")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per part, not per document
    return written(parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), "token-manifest")


def _mapped(file: str, kind: str) -> np.ndarray:
    """A file's integers: memory-mapped on a local or mounted folder, else read from its store."""
    store, path = fs.FileSystem.from_uri(file)
    if store.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=kind)


def read_documents(file: str, bits: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, offset in the part, ids) of each document of a part, in order."""
    index, ids = _mapped(f"{file}.docs", "<i8"), _mapped(f"{file}.ids", f"<u{bits // 8}")
    n = len(index) // 2
    for i in range(n):
        begin, end = int(index[n + i]), int(index[n + i + 1])
        yield (None if index[i] == NO_ID else int(index[i])), begin, ids[begin:end]


def digest_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = [(doc, part["base"] + begin, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc, begin, ids in read_documents(part["file"], part["bits"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = manifest.repartition(max(1, manifest.count()), "part")
    return parts.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

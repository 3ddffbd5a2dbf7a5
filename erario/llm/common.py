"""Shared helpers of the text operators: written intermediates and per-task word tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from erario.config import checkpoint_dir


def shared_folder(df: DataFrame, label: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once as Parquet in the shared folder and read back.

    Later steps reread files instead of recomputing, whatever executors are
    lost, and joins see plain scans whose size Spark knows and whose skewed
    partitions it can split.
    """
    path = shared_folder(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_pieces(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes``, so that memory does not
    depend on how long the texts of a batch are. A longer single row stays whole."""
    for batch in batches:
        if batch.nbytes <= max_bytes:
            if batch.num_rows:
                yield batch
            continue
        step = max(1, batch.num_rows * max_bytes // batch.nbytes)
        start = 0
        while start < batch.num_rows:
            size = min(step, batch.num_rows - start)
            while size > 1 and batch.slice(start, size).nbytes > 2 * max_bytes:
                size //= 2
            yield batch.slice(start, size)
            start += size


_kept: list[Any] = [None, None]


def kept_in_worker(kind: str, key: Any, make: Callable[[], Any]) -> Any:
    """The object that the Python worker made for (``kind``, ``key``) in an
    earlier task, else a new one. Tasks of a job then share what they learned
    about words. A worker holds one such object, so the steps of a pipeline do
    not pile up their tables."""
    if _kept[0] != (kind, key):
        _kept[:] = [None, None]
        _kept[:] = [(kind, key), make()]
    return _kept[1]


class WordTable:
    """Remembers what a costly function returns for each distinct word.

    Natural text repeats its words, so a task computes most of them once. The
    table is emptied when it would outgrow ``limit`` words.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[Any]], limit: int = 400_000):
        self._compute, self._limit = compute, limit
        self._known: dict[str, Any] = {}

    def of(self, texts: Iterable[Sequence[str]]) -> Callable[[str], Any]:
        """A lookup that knows every word of ``texts``."""
        words: set[str] = set()
        for text in texts:
            words.update(text)
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > self._limit:
            self._known, new = {}, list(words)
        if new:
            self._known.update(zip(new, self._compute(new)))
        return self._known.__getitem__

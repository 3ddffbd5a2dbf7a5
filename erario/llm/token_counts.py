"""Token counts of whole texts, huge ones in overlapping chunks.

A text longer than ``CHUNK`` characters is encoded in overlapping chunks with
character offsets. Two neighbours are spliced at a place where both start a
token and where a token must start in any context: a space with a visible
character on each side. If their overlap has no such place it is widened, up
to encoding the rest of the text at once. The sum equals the count of the
whole text, while memory follows the chunk, not the document. Shorter texts are
encoded word by word.

Defined cases: a NULL text counts as empty and has no tokens. Rows are counted
one by one, so repeated rows and NULL ids stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.common import kept_in_worker, text_pieces
from erario.llm.tokenizers_by_word import WordEncoder, cuts_at_spaces

CHUNK = 50_000
OVERLAP = 500
LIMIT = 512


def _starts(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Where each token of a chunk starts, in characters of the whole text."""
    offsets = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
    return np.fromiter((a for a, _ in offsets), dtype=np.int64, count=len(offsets)) + begin


def _splice(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """The last proven common start of a token strictly inside the overlap."""
    for at in np.intersect1d(left[left > begin], right)[::-1].tolist():
        if at + 1 < end and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace():
            return at
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text`` from overlapping chunks."""
    total, counted, begin = 0, 0, 0
    left = _starts(tokenizer, text, 0, chunk)
    while begin + chunk < len(text):
        end, width, at = begin + chunk, overlap, None
        while at is None:
            following = end - width
            if following <= counted:
                return total + len(tokenizer.encode(text[counted:], add_special_tokens=False).ids)
            right = _starts(tokenizer, text, following, following + chunk)
            at = _splice(text, left, right, following, end)
            width *= 2
        total += int(((left >= counted) & (left < at)).sum())
        counted, begin, left = at, following, right
    return total + int((left >= counted).sum())


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``tokenizer_path`` is a ``tokenizer.json`` or a SentencePiece ``.model``
    file; the latter's texts are encoded whole.
    """
    with open(tokenizer_path, "rb") as f:
        definition = f.read()
    pieces = tokenizer_path.endswith(".model")
    chunked = not pieces and cuts_at_spaces(definition.decode())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pieces:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=definition)
            count = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            encoder = kept_in_worker("token counts", definition, lambda: WordEncoder(definition.decode(), len))
            count = lambda texts: [sum(counts) for counts in encoder.texts(texts)]
        for batch in text_pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            long = [chunked and len(t) > chunk for t in texts]
            tokens = count(["" if big else t for t, big in zip(texts, long)])
            for i in np.flatnonzero(long).tolist():
                tokens[i] = count_in_chunks(encoder.tokenizer, texts[i], chunk)
            n = pa.array(tokens, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), n,
                 pa.array(np.asarray(tokens) > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")

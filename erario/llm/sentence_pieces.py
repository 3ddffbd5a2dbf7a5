"""SentencePiece encoding and decoding over a trie of distinct words.

The distinct words of a task's texts, each with the mark that stands for the
space before it, are sorted, which lines them up as a depth-first walk of their
trie. The walk keeps the forward state of every prefix and extends only what
differs from the word before.

* Unigram models: the state is the best score of a prefix and its last piece
  (Viterbi).
* BPE models: merges are greedy, so a best total score would give other pieces
  than the model. The state is the last piece of the prefix's own encoding.
  A prefix has exactly one encoding, and a piece may follow another exactly if
  the model encodes the two together as those two, so one valid extension
  exists at every letter.

Both give the ids of the SentencePiece library for models with the identity
normaliser. Letters outside the vocabulary become byte pieces, or the unknown
piece where a model has none.

Defined cases: a NULL text counts as empty and has no pieces; rows are encoded
one by one, so repeated rows and NULL ids stay. A literal mark (U+2581) in a
text decodes to a space, as in the library; every other text survives the
round trip.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.common import WordTable, kept_in_worker, text_pieces

MARK = "▁"
_MARKED = re.compile(f"{MARK}+[^{MARK}]*")


class PieceModel:
    """Vocabulary and word encoder of one model."""

    def __init__(self, pieces: dict[str, tuple[int, float]], greedy: bool, byte_ids: list[int] | None, unknown: int):
        self.pieces, self.greedy, self.byte_ids, self.unknown = pieces, greedy, byte_ids, unknown
        self.longest = max(map(len, pieces), default=1)
        self.floor = min((s for _, s in pieces.values()), default=0.0) - 10.0
        self._pairs: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, proto: bytes) -> "PieceModel":
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(proto)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models with the identity normaliser, kept white space and a dummy prefix are supported")
        model = SentencePieceProcessor(model_proto=proto)
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces that span words are not supported")
        has_bytes = any(model.is_byte(i) for i in range(len(model)))
        return cls(pieces, spec.trainer_spec.model_type == 2,
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if has_bytes else None, model.unk_id())

    def merged(self, text: str) -> list[str]:
        """Greedy merges of a short text: always the best-scored pair, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.pieces.get(a + b) for a, b in zip(parts, parts[1:])]
            at = max((i for i, p in enumerate(joined) if p), key=lambda i: (joined[i][1], -i), default=None)
            if at is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        key = (before, piece)
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) > 500_000:
                self._pairs.clear()
            known = self._pairs[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each marked word."""
        order = sorted(range(len(words)), key=words.__getitem__)
        out: list[list[int]] = [[]] * len(words)
        last = [""]  # last[i]: last piece of the first i letters
        score = [0.0]
        previous = ""
        for index in order:
            word = words[index]
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], score[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                self._extend(word, end, last, score)
            pieces: list[str] = []  # from the end
            end = len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            out[index] = [i for piece in reversed(pieces) for i in self._ids(piece)]
            previous = word
        return out

    def _extend(self, word: str, end: int, last: list[str], score: list[float]) -> None:
        pieces = self.pieces
        if self.greedy:
            follows = self.follows
            for begin in range(end - 1, max(-1, end - 1 - self.longest), -1):  # last pieces are mostly short
                piece = word[begin:end]
                if (begin == end - 1 or piece in pieces) and follows(last[begin], piece):
                    last.append(piece)
                    return
            raise AssertionError("every prefix has an encoding")
        best, chosen = score[end - 1] + pieces.get(word[end - 1], (0, self.floor))[1], word[end - 1]
        for begin in range(max(0, end - self.longest), end - 1):
            found = pieces.get(word[begin:end])
            if found and score[begin] + found[1] > best:
                best, chosen = score[begin] + found[1], word[begin:end]
        score.append(best)
        last.append(chosen)

    def _ids(self, piece: str) -> list[int]:
        found = self.pieces.get(piece)
        if found:
            return [found[0]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]


class PieceCodec:
    """Texts to ids (as packed 32-bit integers) and back."""

    def __init__(self, model: PieceModel):
        self._table = WordTable(lambda words: [array("i", ids).tobytes() for ids in model.encode_words([MARK + w for w in words])])
        self._bytes = {i: p.replace(MARK, " ").encode() for p, (i, _) in model.pieces.items()}
        self._bytes.update((i, bytes([b])) for b, i in enumerate(model.byte_ids or []))
        self._bytes.setdefault(model.unknown, " ⁇ ".encode())

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self._words(t) for t in texts]
        of = self._table.of(words)
        return [b"".join(map(of, w)) for w in words]

    @staticmethod
    def _words(text: str) -> list[str]:
        """The marked words of a text without their first mark."""
        if not text:
            return []
        words = text.split(" ")
        if "" in words or MARK in text:
            return [w[1:] for w in _MARKED.findall(MARK + text.replace(" ", MARK))]
        return words

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the piece ids of the whole text, and the text decoded from them."""
    with open(model_path, "rb") as f:
        proto = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_in_worker("sentence pieces", proto, lambda: PieceCodec(PieceModel.load(proto)))
        for batch in text_pieces(batches):
            rows = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.concatenate([np.zeros(1, np.int32), np.cumsum([len(r) // 4 for r in rows], dtype=np.int32)])
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
            texts = [codec.decode(np.frombuffer(r, np.int32).tolist()) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), ids), pa.array(texts, pa.string())],
                names=["doc_id", "piece_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece_ids array<int>, decoded string")

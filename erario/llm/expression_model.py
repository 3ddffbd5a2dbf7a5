"""Class-conditional Kneser-Ney model of the expressions in toxic and ordinary texts.

An expression (a word with its inflections) is read letter by letter. The
longest context keeps its own counts for each class; every shorter context is
shared by both, with Kneser-Ney continuation counts. A rare or unseen form of
a known insult therefore meets the class counts of the stem it starts with,
and everything else falls back to letters that say nothing about the class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CONTEXT = 5
DISCOUNT = 0.75
BLOCK = 20_000
START, END = "\x02", "\x03"
_PRIME = np.uint64(0x100000001B3)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters with a start and an end mark per word: code, word index, place in the word."""
    codes = np.frombuffer("".join(f"{START}{w}{END}" for w in words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = np.fromiter((len(w) + 2 for w in words), dtype=np.int64, count=len(words))
    starts = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    return codes, word, np.arange(len(codes), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)


def _orders(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For k = 0..CONTEXT, hashes at each letter: of the k letters before it, of
    those with the letter, and of one letter more. Only one order is held at a time."""
    letter = (codes.astype(np.uint64) + np.uint64(1)) * _SPREAD
    letter ^= letter >> np.uint64(29)
    context, gram = np.zeros(len(codes), np.uint64), letter
    for k in range(CONTEXT + 1):
        before = np.concatenate([np.zeros(1, np.uint64), gram[:-1]])
        longer = before * _PRIME
        longer += letter
        yield k, context, gram, longer
        context, gram = before, longer


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing, np.float32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.float32(missing))


def _united(known: tuple[np.ndarray, ...] | None, new: tuple[np.ndarray, ...], summed: int) -> tuple[np.ndarray, ...]:
    """Rows of both, one per key (the first column). The last ``summed`` columns are added up."""
    columns = new if known is None else tuple(np.concatenate(pair) for pair in zip(known, new))
    keys, first, place = np.unique(columns[0], return_index=True, return_inverse=True)
    fixed = len(columns) - summed
    return keys, *(c[first] for c in columns[1:fixed]), *(np.bincount(place, c, len(keys)) for c in columns[fixed:])


def _discounted(keys: np.ndarray, context: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Kneser-Ney tables of one order, both sorted by hash: discounted share of
    each gram, and the mass each context passes to the shorter one."""
    contexts, of = np.unique(context, return_inverse=True)
    total = np.bincount(of, count, len(contexts))
    cut = np.minimum(count, DISCOUNT)
    passed = np.bincount(of, cut, len(contexts))
    safe = np.maximum(total, 1e-12)
    share = (count - cut) / safe[of]
    return keys, share.astype(np.float32), contexts, np.where(total > 0, passed / safe, 1).astype(np.float32)


@dataclass
class ExpressionModel:
    """Tables by order. ``shared[k]`` serves both classes; ``own[class][k]`` the longest contexts."""

    shared: list[tuple[np.ndarray, ...]]
    own: list[dict[int, tuple[np.ndarray, ...]]]
    letters: int

    @classmethod
    def fit(cls, words: pa.StringArray, ordinary: np.ndarray, toxic: np.ndarray) -> "ExpressionModel":
        """``ordinary`` and ``toxic``: how often each of the distinct words occurs in texts of the class.

        Words are counted in blocks, so memory follows the number of distinct
        letter sequences and not that of letters.
        """
        own: dict[int, tuple[np.ndarray, ...]] = {}
        inner: dict[int, tuple[np.ndarray, ...]] = {}
        seen = np.zeros(0, "<u4")
        for start in range(0, len(words), BLOCK):
            counts = [c[start:start + BLOCK] for c in (ordinary, toxic)]
            codes, word, place = _letters(words[start:start + BLOCK].to_pylist())
            seen = np.union1d(seen, codes)
            for k, context, gram, longer in _orders(codes):
                if k:
                    top = np.flatnonzero((place == k) | ((place > k) & (k == CONTEXT)))
                    own[k] = _united(own.get(k), (gram[top], context[top], *(c[word[top]] for c in counts)), summed=2)
                if k < CONTEXT:
                    at = np.flatnonzero(place >= k + 1)
                    inner[k] = _united(inner.get(k), (longer[at], gram[at], context[at]), summed=0)
        shared = []
        for _, gram, context in inner.values():
            keys, first, kinds = np.unique(gram, return_index=True, return_counts=True)
            shared.append(_discounted(keys, context[first], kinds))
        by_class = [{k: _discounted(keys, context, counts[c]) for k, (keys, context, *counts) in own.items()} for c in (0, 1)]
        return cls(shared, by_class, len(seen) + 1)

    def ratios(self, words: list[str]) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of each word."""
        if not words:
            return np.zeros(0)
        codes, word, place = _letters(words)
        likely = np.full(len(codes), 1.0 / self.letters, np.float32)
        total = np.zeros(len(codes))
        for k, context, gram, _ in _orders(codes):
            top = np.flatnonzero((place == k) | ((place > k) & (k == CONTEXT))) if k else np.zeros(0, np.int64)
            if len(top):
                logs = []
                for tables in self.own:
                    keys, share, contexts, passed = tables[k]
                    p = _lookup(keys, share, gram[top], 0) + _lookup(contexts, passed, context[top], 1) * likely[top]
                    logs.append(np.log(p))
                total[top] = logs[1] - logs[0]
            if k < CONTEXT:
                keys, share, contexts, passed = self.shared[k]
                rest = np.flatnonzero(place > k)
                likely[rest] = _lookup(keys, share, gram[rest], 0) + _lookup(contexts, passed, context[rest], 1) * likely[rest]
        return np.bincount(word, total, len(words))

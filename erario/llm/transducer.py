"""Minimal acyclic transducers: sorted words to their places, in little memory.

States with the same continuations are shared, so common endings are stored once,
as a trie shares common beginnings. Every arc carries how many words lie before those
behind it; the sum along a word's path is its lexicographic place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class Transducer:
    """``keys``: state * 256 + byte of every arc, sorted; ``targets`` and ``skips`` belong to
    them. ``final`` marks the states that end a word, ``root`` is where words start."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray, root: int):
        self.keys, self.targets, self.skips, self.final, self.root = keys, targets, skips, final, root

    @classmethod
    def build(cls, words: Iterable[bytes]) -> "Transducer":
        """From distinct words in ascending order.

        Only the states along the latest word are open. Once a word leaves that path,
        the states behind the fork are final: each becomes the known state with the
        same arcs, or a new one.
        """
        known: dict[tuple, int] = {}
        final: list[bool] = []
        sizes: list[int] = []  # words behind each state
        keys: list[int] = []
        targets: list[int] = []
        skips: list[int] = []

        def close(ends: bool, arcs: list[int]) -> int:
            kind = (ends, *arcs)
            state = known.get(kind)
            if state is None:
                state = known[kind] = len(final)
                before = int(ends)
                for arc in arcs:
                    keys.append(state << 8 | arc & 255)
                    targets.append(arc >> 8)
                    skips.append(before)
                    before += sizes[arc >> 8]
                final.append(ends)
                sizes.append(before)
            return state

        path: list[list[int]] = [[]]  # arcs (target * 256 + byte) of the open states
        ends = [False]
        last = b""

        def fold(depth: int) -> None:
            while len(path) > depth + 1:
                state = close(ends.pop(), path.pop())
                path[-1].append(state << 8 | last[len(path) - 1])

        for word in words:
            shared, most = 0, min(len(last), len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            fold(shared)
            for _ in range(shared, len(word)):
                path.append([])
                ends.append(False)
            ends[-1] = True
            last = word
        fold(0)
        root = close(ends[0], path[0])
        # States are numbered as they close and list their arcs in order of bytes: already sorted.
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(skips, np.int64), np.array(final, bool), root)

    def places(self, words: Sequence[bytes]) -> np.ndarray:
        """The lexicographic place of each word, -1 for unknown ones. All words advance together."""
        out = np.full(len(words), -1, np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes)
        word = np.arange(len(words))
        state, place = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        while len(word):
            done = at == ends
            if done.any():
                found = done & self.final[state]
                out[word[found]] = place[found]
                going = ~done
                word, at, ends, state, place = word[going], at[going], ends[going], state[going], place[going]
            if not len(word) or not len(self.keys):
                break
            wanted = state << 8 | letters[at]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            going = self.keys[arc] == wanted
            arc = arc[going]
            word, at, ends = word[going], at[going] + 1, ends[going]
            state, place = self.targets[arc].astype(np.int64), place[going] + self.skips[arc]
        return out

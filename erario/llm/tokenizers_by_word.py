"""Byte-level BPE encoding of many texts, word by word.

A byte-level tokenizer first cuts a text into runs of letters, digits, signs
and white space, and merges never cross those cuts. A space with a visible
character on both sides always starts such a run, so the ids of a text are the
ids of its words one after another, and a task encodes each distinct word once.
Tokenizers of other kinds get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from typing import Any

_SPACE_RUN = re.compile(r"\s\s")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
_FIRST = "\x00"  # marks the first word of a text, which has no space before it
_SIGNS = ".,;:!?&%$#*|()"


def load_tokenizer(definition: str):
    """The tokenizer of a ``tokenizer.json`` text, single-threaded inside Spark tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def cuts_at_spaces(definition: str) -> bool:
    """Whether a space between visible characters always starts a new run."""
    spec = json.loads(definition)
    before = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None and before.get("type") == "ByteLevel"
        and before.get("use_regex", True) and not before.get("add_prefix_space", True)
        and not any(" " in t["content"] or t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in spec.get("added_tokens", []))
    )


def split_words(text: str) -> list[str]:
    """Words that can be encoded alone; all but the first have lost the one space before them."""
    if _FIRST not in text and not _SPACE_RUN.search(text):
        words = text.split(" ")
    else:
        first, *rest = _WORD_START.split(text)
        words = [first, *(w[1:] for w in rest)]
    words[0] = _FIRST + words[0]
    return words


class WordEncoder(dict):
    """The finished value of each word seen so far, encoded when first asked for.

    ``finish`` turns the ids of a word into what the caller adds up (bytes, a
    count). The table is emptied between batches once it holds ``limit`` words.
    """

    def __init__(self, definition: str, finish: Callable[[list[int]], Any], limit: int = 1_500_000):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self._by_word = cuts_at_spaces(definition)
        self._finish, self._limit = finish, limit

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> Any:
        # Signs after a letter are a run of their own, so "word" serves "word," as well.
        stem = word.rstrip(_SIGNS)
        if stem != word and stem[-1:].isalpha():
            value = self[stem] + self._finish(self._ids(word[len(stem):]))
        else:
            value = self._finish(self._ids(word[1:] if word[:1] == _FIRST else " " + word))
        self[word] = value
        return value

    def texts(self, texts: list[str]) -> Iterator[Iterator[Any]]:
        """Per text, the finished values whose concatenation or sum is that of the whole text."""
        if not self._by_word:
            return ([self._finish(self._ids(t))] for t in texts)
        if len(self) > self._limit:
            self.clear()
        return (map(self.__getitem__, split_words(t)) for t in texts)


def packed(code: str) -> Callable[[list[int]], bytes]:
    """Ids as machine integers of an ``array`` type code, e.g. ``H`` for 16 bits."""
    return lambda ids: array(code, ids).tobytes()

r"""Chat formatting with typed content parts and a loss mask.

A turn's content is a list of parts (text, image, audio, document). A visitor
flattens them in order: text is escaped, and every attachment becomes a
placeholder ``<part kind n>``, while its reference and the number of tokens it
expands to are recorded. The template writes a turn as::

    ### role: content</turn>\n

Control strings inside a role or text get a backslash in front, and a backslash
is doubled, so the format can be read back exactly. The loss mask covers what
an assistant wrote: the spans between role and ``</turn>`` that are text.

Formatting works turn by turn. Reading back streams each conversation in turn
order through running digests, so a conversation of any length needs no more
memory than one turn.

Defined cases: a NULL role or text counts as empty; turns of a conversation
that share a number are ordered by role, then by content; NULL turn numbers come
first; rows with a NULL conversation id form one conversation. An unknown kind
of part is an error.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.common import text_pieces, written

END = "</turn>"
_CONTROL = re.compile(r"\\|</turn>|<part |### |: ")
_ESCAPED = re.compile(r"\\(.)", re.S)
_HEADER = re.compile(r"### ((?:[^\\:]|\\.|:(?! ))*): ", re.S)
_TOKEN = re.compile(r"\\.|</turn>|<part \w+ \d+>", re.S)
TRAINED_ROLE = "assistant"
# Tokens of an attachment that states none of its own.
EXPANSION = {"image": 576, "audio": 750, "document": 1024}
FORMATTED = ("formatted string, loss array<struct<begin:int,end:int>>, "
             "attachments array<struct<kind:string,ref:string,tokens:int>>, attachment_tokens long")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn."""

    def __init__(self, role: str, first_attachment: int = 1):
        self.out = f"### {escape(role)}: "
        self.trained = role == TRAINED_ROLE
        self.loss: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []
        self._next = first_attachment

    def visit(self, part: dict[str, Any]) -> None:
        kind = part.get("type") or "text"
        if kind == "text":
            self.visit_text(part.get("text") or "")
        elif kind in EXPANSION:
            self.visit_attachment(kind, part)
        else:
            raise ValueError(f"unknown content part: {kind}")

    def visit_text(self, text: str) -> None:
        begin = len(self.out)
        self.out += escape(text)
        if self.trained and text:
            self.loss.append({"begin": begin, "end": len(self.out)})

    def visit_attachment(self, kind: str, part: dict[str, Any]) -> None:
        self.out += f"<part {kind} {self._next}>"
        self._next += 1
        tokens = part.get("tokens")
        self.attachments.append({"kind": kind, "ref": part.get("ref"), "tokens": EXPANSION[kind] if tokens is None else tokens})

    def turn(self) -> dict[str, Any]:
        return {"formatted": self.out + END + "\n", "loss": self.loss, "attachments": self.attachments,
                "attachment_tokens": sum(a["tokens"] for a in self.attachments)}


def format_turn(role: str | None, parts: list[dict[str, Any]]) -> dict[str, Any]:
    visitor = PartVisitor(role or "")
    for part in parts:
        visitor.visit(part)
    return visitor.turn()


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, placeholders left in place."""
    header = _HEADER.match(formatted)
    end = next(m.start() for m in _TOKEN.finditer(formatted, header.end()) if m[0] == END)
    return unescape(header[1]), unescape(formatted[header.end():end])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and the formatted turn with its loss spans (in code
    points) and attachments. Content is the column ``parts`` (array of structs
    with type, text, ref, tokens) where ``turns`` has it, else ``text``."""
    typed = "parts" in turns.columns and turns.schema["parts"].dataType.typeName() == "array"
    content = "parts" if typed else "text"
    keys = [f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
        attachment = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())])
        kinds = {"formatted": pa.string(), "loss": pa.list_(span), "attachments": pa.list_(attachment), "attachment_tokens": pa.int64()}
        for batch in text_pieces(batches):
            rows = [format_turn(role, (value or []) if typed else [{"text": value}])
                    for role, value in zip(batch.column("role").to_pylist(), batch.column(content).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *(pa.array([r[c] for r in rows], kind) for c, kind in kinds.items())],
                names=["conv_id", "turn", *kinds])

    return turns.select("conv_id", "turn", "role", content).mapInArrow(run, ", ".join([*keys, FORMATTED]))


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: Any):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self._all, self._loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict[str, int]]) -> None:
        role, text = read_turn(formatted)
        self._all.update(f"{role}\n{text}\n".encode())
        self.turns += 1
        self.chars += len(formatted)
        for span in loss:
            masked = unescape(formatted[span["begin"]:span["end"]])
            self.loss_chars += len(masked)
            self._loss.update(masked.encode())

    def row(self) -> dict[str, Any]:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self._all.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self._loss.hexdigest(), "formatted_chars": self.chars}


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns again: one row of digests per conversation."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        current: _Digest | None = None
        for batch in batches:
            schema = schema or pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            done = []
            for piece in text_pieces(iter([batch])):
                for conv_id, text, loss in zip(*(piece.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                    if current is None or conv_id != current.conv_id:
                        if current is not None:
                            done.append(current.row())
                        current = _Digest(conv_id)
                    current.add(text, loss)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema=schema)

    return ordered.mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_and_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations into stored turns and return their digests as read back."""
    return digest_conversations(written(format_conversations(turns), "formatted-turns"))

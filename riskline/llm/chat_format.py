"""Conversations as training text: typed content parts, turn marks, reversible escapes and a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import with_workers

TURN, TURN_TEXT, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 400}  # per 14x14 patch, per second, per page
PART = "struct<kind:string,text:string,ref:string,units:bigint>"
# The first sign of a control string of this template or a common other one; backslashes after it are escapes.
_OPENING = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_ESCAPE, _UNESCAPE = re.compile(_OPENING), re.compile(_OPENING.replace(r"(\\*)", r"\\(\\*)"))
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into whatever looks like a control string; ``unescape`` takes exactly that one out again."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


class Attachment(NamedTuple):
    kind: str
    ref: str | None
    position: int
    tokens: int


class Flattener:
    """Visits the parts of a conversation in order and writes them into one string."""

    def __init__(self):
        self.written: list[str] = []
        self.length = 0
        self.attachments: list[Attachment] = []
        self.loss: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_other(self, part: dict) -> None:
        tokens = TOKENS_PER_UNIT.get(part["kind"], 1) * max(1, part["units"] or 1)
        self.attachments.append(Attachment(part["kind"], part["ref"], self.length, tokens))
        self.write(f"<|{escape(part['kind'])}:{len(self.attachments) - 1}|>")

    def turn(self, role: str | None, parts: list[dict]) -> None:
        self.write(TURN + escape(role or "") + TURN_TEXT)
        start = self.length
        # Texts that touch are escaped as one, since control strings may lie across them.
        for is_text, group in groupby((p for p in parts if p), lambda p: (p["kind"] or "text") == "text"):
            for part in [{"kind": "text", "text": "".join(p["text"] or "" for p in group)}] if is_text else group:
                self.visit(part)
        if role == "assistant":
            self.loss.append((start, self.length))
        self.write(TURN_END + "\n")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation; placeholders of attachments stay in the text."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def read_loss_text(formatted: str, spans: list[tuple[int, int]]) -> str:
    """All text under the loss mask."""
    return "".join(unescape(formatted[start:end]) for start, end in spans)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())]))
FORMATTED = ("conv_id long, formatted string, loss array<struct<start:long,end:long>>, "
             "attachments array<struct<kind:string,ref:string,position:long,tokens:long>>")


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = []
        for turns in batch.column("turns"):
            done.append(flat := Flattener())
            for turn in turns.as_py():
                flat.turn(turn["role"], turn["parts"] or [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(["".join(f.written) for f in done], pa.string()),
             pa.array([f.loss for f in done], _SPANS), pa.array([[tuple(a) for a in f.attachments] for f in done], _ATTACHMENTS)],
            ["conv_id", "formatted", "loss", "attachments"])


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation as one string with turn marks.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``text`` or ``parts``,
    an array of (kind, text, ref, units) whose kind is text, image, audio or
    document; units are image patches, seconds or pages. Returns per conversation
    ``formatted``, ``loss`` (spans of the assistant's texts) and ``attachments`` (the
    kind, reference and position of each placeholder and the tokens it expands to).

    Rows are ordered by turn, then role and content; repeated rows are kept. A
    null text is empty, a null part is nothing, a null role has no name, and rows without conv_id make
    up one conversation.
    """
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", F.expr(
            f"array(CAST(struct('text', coalesce(text, ''), NULL, NULL) AS {PART}))"))
    whole = with_workers(turns).groupBy(F.col("conv_id").cast("long")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    return whole.toDF("conv_id", "turns").mapInArrow(_formatted, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the loss mask."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        def hexadecimal(text: str) -> str:
            return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

        for batch in batches:
            rows = []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns, learned = read_turns(text), read_loss_text(text, [(s["start"], s["end"]) for s in loss])
                rows.append((len(turns), hexadecimal("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(learned), hexadecimal(learned), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")

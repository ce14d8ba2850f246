"""Chat formatting: conversations of typed content parts to one training string each, and back.

A visitor goes through the parts of a turn (text, image, audio, document) and
writes text as it is and everything else as a placeholder in its place; it records
which attachment each placeholder stands for and how many tokens the attachment
will take once expanded. The template marks every turn; control strings within texts
are escaped, so a text can never open or close a turn, and ``read_back`` restores
the turns exactly.

Turns stream through in order, so a task holds one conversation's output at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
# Every mark above starts with "<|"; the others are control strings of common chat templates.
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"
ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")

PART_TYPE = ("struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, "
             "pages: array<struct<text: string, images: array<string>>>>")
ATTACHMENT_TYPE = "struct<turn: bigint, kind: string, ref: string, n_tokens: bigint>"
OUTPUT = (f"formatted string, loss_spans array<struct<start: bigint, stop: bigint>>, "
          f"attachments array<{ATTACHMENT_TYPE}>, n_turns bigint")

PATCH_PIXELS = 28
DEFAULT_IMAGE_TOKENS = 256
AUDIO_TOKENS_PER_SECOND = 25


def escape(text: str) -> str:
    """``text`` with one more backslash inside each control string, so that none is left."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


class PartVisitor:
    """Flattens the parts of one turn into a string and its attachments."""

    def __init__(self) -> None:
        self.written: list[str] = []
        self.texts: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        """Write one part. A null part is nothing; a kind that isn't known is an error."""
        if part is not None:
            kind = part.get("kind") or "text"
            handler = getattr(self, f"visit_{kind}", None)
            if handler is None:
                raise ValueError(f"unknown kind of content part: {kind}")
            handler(part)

    def content(self) -> str:
        """What was written so far. Texts in a row are escaped as one, since they may form a control string together."""
        self.written.append(escape("".join(self.texts)))
        self.texts = []
        return "".join(self.written)

    def attach(self, kind: str, ref: str | None, n_tokens: int) -> None:
        self.content()
        self.written.append(f"<|{kind}|>")
        self.attachments.append({"kind": kind, "ref": ref, "n_tokens": n_tokens})

    def visit_text(self, part: dict) -> None:
        self.texts.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        width, height = part.get("width"), part.get("height")
        known = width and height
        self.attach("image", part.get("ref"),
                    ceil(width / PATCH_PIXELS) * ceil(height / PATCH_PIXELS) if known else DEFAULT_IMAGE_TOKENS)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part.get("ref"), ceil((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        """A document is a placeholder that takes no tokens itself, followed by its pages' texts and images."""
        self.attach("document", part.get("ref"), 0)
        for page in part.get("pages") or []:
            self.visit_text(page)
            for ref in page.get("images") or []:
                self.visit_image({"ref": ref})


def format_conversation(turns: Iterable[dict], loss_roles: tuple[str, ...] = ("assistant",)) -> dict:
    """One conversation of ordered {turn, role, parts} as a string, its loss spans and its attachments.

    A loss span covers the content of a turn, neither its role nor its marks.
    """
    written, spans, attachments = [], [], []
    at = n_turns = 0
    for turn in turns:
        visitor = PartVisitor()
        for part in turn["parts"] or []:
            visitor.visit(part)
        role = turn["role"] or ""
        head, body = f"{TURN}{escape(role)}{BODY}", visitor.content()
        if role in loss_roles:
            spans.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        attachments += [{"turn": turn["turn"], **found} for found in visitor.attachments]
        written += [head, body, END]
        at += len(head) + len(body) + len(END)
        n_turns += 1
    return {"formatted": "".join(written), "loss_spans": spans, "attachments": attachments, "n_turns": n_turns}


def read_back(formatted: str) -> list[tuple[str, str]]:
    """(role, content) of each turn of a formatted conversation; placeholders stay in the content."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, body = turn.removeprefix(TURN).partition(BODY)
        turns.append((unescape(role), unescape(body)))
    return turns


def text_part(text_col: str = "text"):
    """A column of content parts that holds just the text of ``text_col``."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text_col).alias("text"))
                   .cast("struct<kind: string, text: string>"))


def format_chats(turns: DataFrame, id_col: str = "conv_id", loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: (id, formatted, loss_spans, attachments, n_turns).

    ``turns`` holds (id, turn, role, parts), where a part has a ``kind`` and the
    fields of :data:`PART_TYPE` that it needs. Turns are ordered by number, null
    first; turns of equal number by role and content, so repeated rows come out
    side by side. A null role is empty, and rows without an id form one conversation.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, own in groupby(rows, key=lambda row: row[id_col]):
            yield pa.RecordBatch.from_pylist([{id_col: conversation, **format_conversation(own, loss_roles)}], schema)

    kind = turns.schema[id_col].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    attachment = pa.struct([("turn", pa.int64()), ("kind", pa.string()), ("ref", pa.string()), ("n_tokens", pa.int64())])
    schema = pa.schema([(id_col, to_arrow_type(turns.schema[id_col].dataType)), ("formatted", pa.string()), ("loss_spans", pa.list_(span)),
                        ("attachments", pa.list_(attachment)), ("n_turns", pa.int64())])
    ordered = (turns.select(id_col, F.col("turn").cast("long").alias("turn"), "role", "parts")
               .repartition(F.col(id_col)).sortWithinPartitions(id_col, "turn", "role", "parts"))
    return ordered.mapInArrow(of_batches, f"`{id_col}` {kind}, {OUTPUT}")


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What a formatted conversation says, read back from its string and its loss spans.

    (id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the first
    digest covers role, newline, text, newline of each turn; the second the
    unescaped text under the loss mask.
    """
    from hashlib import sha256

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                turns = read_back(row["formatted"])
                loss = "".join(unescape(row["formatted"][span["start"]:span["stop"]]) for span in row["loss_spans"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                found.append((row[id_col], len(turns), sha256(said.encode()).hexdigest(), len(loss),
                              sha256(loss.encode()).hexdigest(), len(row["formatted"])))
            columns = [pa.array(x) for x in zip(*found, strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns[1:]], names)

    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema[id_col].dataType.simpleString()
    return formatted.select(id_col, "formatted", "loss_spans").mapInArrow(
        of_batches, f"`{id_col}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                    "loss_sha256 string, formatted_chars bigint")

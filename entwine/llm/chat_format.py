"""Training text from the event logs of chats.

A chat service logs what happens, not what a conversation says in the end: pieces of an answer as they are streamed,
corrections, and answers begun anew. The log is dealt out by conversation and sorted by sequence, so that one pass folds
the events of each message into its final text and renders it at once. Only one message and one part of the output
are in memory at a time.

Messages are rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings inside a role or text get a backslash
after their first character, or one more where they have some already, so that ``unescape`` restores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that this template or other common ones give a meaning of their own.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
# Kinds of events. Text of an unknown or missing kind is appended like a piece.
PIECE, EDIT, REGENERATE = "piece", "edit", "regenerate"
# Whose messages a model learns to write.
LEARNED_ROLE = "assistant"
# A conversation whose text is longer continues in a further row.
PART_CHARS = 1_000_000

_AFTER_FIRST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"(?<=[<\[])(?=\\*(?:{_AFTER_FIRST}))")
_ESCAPED = re.compile(rf"(?<=[<\[])\\(?=\\*(?:{_AFTER_FIRST}))")
_MESSAGE = re.compile("(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every message in a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _MESSAGE.findall(formatted)]


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str, str]]:
    """Conversation, role and final text of each message, from events in order."""
    place, role, pieces = None, "", []
    for batch in batches:
        for conversation, message, kind, speaker, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place != (conversation, message):
                if place:
                    yield place[0], role, "".join(pieces)
                place, role, pieces = (conversation, message), "", []
            if kind in (EDIT, REGENERATE):
                pieces.clear()
            pieces.append(text or "")
            role = role or speaker or ""
    if place:
        yield place[0], role, "".join(pieces)


def _renderer(kind: pa.DataType):
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    types = {"conv_id": kind, "complete": pa.bool_(), "formatted": pa.string(), "learned": pa.list_(span)}

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, current, texts, length, learned, rows, size = True, None, [], 0, [], [], 0

        def written() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(types)
            return pa.RecordBatch.from_pydict({n: pa.array(c, t) for (n, t), c in zip(types.items(), columns)})

        for conversation, role, text in _messages(batches):
            ended = bool(texts) and conversation != current
            if ended or length >= PART_CHARS:
                rows.append((current, ended and not first, "".join(texts), learned))
                first, size = not ended, size + length  # the rest of a conversation that was cut is not complete either
                texts, length, learned = [], 0, []
            if size >= PART_CHARS:
                yield written()
                rows, size = [], 0
            current, head, text = conversation, f"{START}{escape(role)}{SEPARATOR}", escape(text)
            if role == LEARNED_ROLE:
                learned.append({"start": length + len(head), "end": length + len(head) + len(text)})
            texts.append(f"{head}{text}{END}")
            length += len(texts[-1])
        if texts:
            rows.append((current, False, "".join(texts), learned))
        yield written()

    return render


def format_conversations(events: DataFrame, conversation: str = "conv_id", message: str = "message",
                         sequence: str = "sequence") -> DataFrame:
    """Render all conversations of an event log with columns ``kind``, ``role`` and ``text`` beside the named ones.

    ``message`` orders the messages of a conversation and may be of any type that sorts; ``sequence`` orders the events of a
    message. A ``piece`` is appended, an ``edit`` replaces the text so far, and ``regenerate`` drops it, after which pieces
    follow anew. NULL comes first in either order, a NULL text is empty, and a message's role is the first that its events
    name, or empty. NULL is a conversation like any other. Further columns are ignored.

    Rows are parts of conversations: ``conv_id``, ``part``, ``formatted``, and ``learned``, the borders in ``formatted`` of
    the texts to learn, ``end`` exclusive. Most conversations have one part; ``part`` ascends where there are several. The log
    is cut by size between messages, so no conversation is too large for a task. ``complete`` tells that a part is known to be
    the whole conversation; one beside such a cut may be whole or not.
    """
    kind = events.schema[conversation].dataType
    log = events.repartitionByRange(conversation, message).sortWithinPartitions(conversation, message, sequence)
    return log.select(conversation, message, "kind", "role", "text").mapInArrow(
        _renderer(to_arrow_type(kind)),
        f"conv_id {kind.simpleString()}, complete boolean, formatted string, learned array<struct<start:int,end:int>>",
    ).withColumn("part", F.monotonically_increasing_id())

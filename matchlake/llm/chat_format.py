"""Chat formatting: conversations as training text, with the spans that a model should learn.

Turns stream through the compiled template, so a conversation of any length
needs little memory. Long conversations come out in several parts, cut between
turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.templates import compile_template

#: Marks turns as <|im_start|>role, newline, text, <|im_end|>, newline; assistant texts are learned.
CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | one_line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)

PARTS = "part int, text string, learned array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    r"""Break up control strings: ``<|`` becomes ``<\|``, and one more backslash goes where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Write a role without line breaks."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def from_one_line(text: str) -> str:
    """Undo ``one_line``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "one_line": one_line, "trim": str.strip}


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", part_chars: int = 1 << 20) -> DataFrame:
    """One row or more for each conversation: ``key``, ``part``, ``text`` and ``learned``.

    ``learned`` has the spans of ``text``, in code points, that the template
    marks as generation. Turns go by ``turn``, NULL first; turns of equal number
    by role and text, and repeated rows are written each. NULL roles and texts
    are empty; rows with a NULL key form one conversation. A part ends with the
    turn in which it reaches ``part_chars``. Parts of a conversation follow one
    another in one partition.
    """
    names = [key, turn, role, text]
    rows = turns.select(*names).repartition(key).sortWithinPartitions(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field(key).type
        stream = (row for batch in chain([first], batches) for row in zip(
            *(batch.column(name).to_pylist() for name in (key, role, text)), strict=True))
        for conversation, own in groupby(stream, lambda row: row[0]):
            messages = ({"role": r or "", "text": t or ""} for _, r, t in own)
            for number, (written, spans) in enumerate(_parts(render({"messages": messages}), part_chars)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([conversation], kind), pa.array([number], pa.int32()), pa.array([written], pa.string()),
                    pa.array([[{"start": a, "end": b} for a, b in spans]], learned)], [key, "part", "text", "learned"])

    learned = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return rows.mapInArrow(run, f"`{key}` {turns.schema[key].dataType.simpleString()}, {PARTS}")


def _parts(pieces: Iterator, part_chars: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    written, spans, size = [], [], 0
    for piece in pieces:
        if piece is None:
            if size >= part_chars:
                yield "".join(written), spans
                written, spans, size = [], [], 0
            continue
        if piece[1]:
            spans.append((size, size + len(piece[0])))
        written.append(piece[0])
        size += len(piece[0])
    if written:
        yield "".join(written), spans


def read_turns(part: str) -> list[tuple[str, str]]:
    """The roles and texts in text that ``CHAT_TEMPLATE`` wrote."""
    return [(from_one_line(unescape(role)), unescape(text)) for role, text in _TURN.findall(part)]


def digest_conversations(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read ``format_conversations`` output back, in its partitions: turns, digests and sizes per conversation.

    ``turns_sha256`` covers role, newline, text, newline for each turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text of all learned spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field(key).type
        parts = (row for batch in chain([first], batches) for row in zip(
            *(batch.column(name).to_pylist() for name in (key, "text", "learned")), strict=True))
        for conversation, own in groupby(parts, lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, learned in own:
                chars += len(text)
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in learned:
                    said = unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
            values = [n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation], kind), *(pa.array([v]) for v in values)],
                [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, f"`{key}` {formatted.schema[key].dataType.simpleString()}, n_turns long, "
                                     "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

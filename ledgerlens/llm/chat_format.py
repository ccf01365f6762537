r"""Chat conversations as training text, checked by reading them back.

A turn is written as ``### role: text</turn>`` and a line break. A text may contain these
control strings itself, so every turn is parsed again after it is written. If the result
differs from the source, the turn is written anew with its backslashes and control
strings escaped by a backslash. Plain texts therefore stay as they are, and any text
comes back identical.

Edge cases: null roles and texts are empty; turns go by number (null first), then role
and text; rows that repeat are separate turns; rows without a conversation id form one
conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# A conversation is written in parts of whole turns, so its length is not bounded by
# what one value can hold.
PART_CHARS = 1_000_000
LEARNED_ROLE = "assistant"

CONTROL = r"\\|### |</turn>"
ESCAPED = re.compile(rf"\\({CONTROL})")
TURN = re.compile(
    r"### ((?:[^\\:]|\\.)*+): "
    rf"((?:[^\\#<]++|\\(?:{CONTROL})|\\|#(?!## )|<(?!/turn>))*+)"
    r"</turn>\n",
    re.DOTALL,
)
PARTS = "conv_id bigint, part int, text string, loss array<struct<start:int,end:int>>"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def parse_turns(text: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; the positions are those of the written text."""
    turns, at = [], 0
    while at < len(text):
        turn = TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((re.sub(r"\\(.)", r"\1", turn[1], flags=re.DOTALL), ESCAPED.sub(r"\1", turn[2]), *turn.span(2)))
        at = turn.end()
    return turns


def write_turn(role: str, text: str) -> str:
    """One turn, escaped as far as reading it back requires."""
    name = re.sub(r"([\\:])", r"\\\1", role)
    for body in (text, re.sub(rf"({CONTROL})", r"\\\1", text)):
        written = f"### {name}: {body}</turn>\n"
        try:
            if [turn[:2] for turn in parse_turns(written)] == [(role, text)]:
                return written
        except ValueError:
            continue
    raise ValueError("a turn cannot be read back")


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of conversations from their turns in order."""
    open_part: list = []

    def close() -> Iterator[pa.RecordBatch]:
        if open_part:
            conv_id, part, pieces, loss, _ = open_part
            row = {"conv_id": conv_id, "part": part, "text": "".join(pieces), "loss": loss}
            yield pa.RecordBatch.from_pylist([row], PART_SCHEMA)

    for batch in batches:
        for row in batch.to_pylist():
            role, written = row["role"] or "", write_turn(row["role"] or "", row["text"] or "")
            same = bool(open_part) and open_part[0] == row["conv_id"]
            if not same or open_part[4] + len(written) > PART_CHARS:
                yield from close()
                open_part = [row["conv_id"], open_part[1] + 1 if same else 0, [], [], 0]
            if role == LEARNED_ROLE:
                _, _, start, end = parse_turns(written)[0]
                open_part[3].append({"start": open_part[4] + start, "end": open_part[4] + end})
            open_part[2].append(written)
            open_part[4] += len(written)
    yield from close()


PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, text, loss) from turns (conv_id, turn, role, text).

    ``loss`` marks what a model learns to write: the assistant's texts, as positions in
    ``text``. The parts of a conversation follow each other in one partition. Turns are
    streamed in order, so a long conversation never has to fit in memory.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_write, PARTS)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations from their parts in order."""
    names = [field.split()[0] for field in DIGESTS.split(", ")]
    now: list = []

    def close() -> Iterator[pa.RecordBatch]:
        if now:
            conv_id, n, turns, loss_chars, loss, chars = now
            values = [conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names)

    for batch in batches:
        for row in batch.to_pylist():
            if not now or now[0] != row["conv_id"]:
                yield from close()
                now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse_turns(row["text"]):
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
            for span in row["loss"]:
                learned = ESCAPED.sub(r"\1", row["text"][span["start"] : span["end"]])
                now[3] += len(learned)
                now[4].update(learned.encode())
            now[5] += len(row["text"])
    yield from close()


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What :func:`formatted_conversations` wrote, read back from its text: turns, loss
    and length of each conversation. ``parts`` must be in the order it gives them."""
    return parts.mapInArrow(_digest, DIGESTS)

"""Chat logs as training text.

A log is a stream of events. Events are dealt out by conversation, sorted by sequence number and
folded into final messages:

* ``message`` starts a message of a turn with its first text;
* ``delta`` appends streamed text to the newest message of its turn, starting it if there is none;
* ``edit`` replaces that message's text;
* ``regenerate`` takes back that message's text and every message after it.

The messages are then rendered with a template that marks turns. Its control strings, where they
occur inside a text, are broken up by a backslash, which reading back takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings with a meaning to the template or to common chat tokenizers.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>")
_BREAK = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_MEND = re.compile("|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string."""
    return _BREAK.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _MEND.sub(lambda m: m[0][0], text)


def _role_out(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and its loss mask: the spans of the assistant's texts."""
    parts, mask, at = [], [], 0
    for role, text in messages:
        head, body = f"<s>{_role_out(role)}\n", escape(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, "</s>\n")
        at += len(head) + len(body) + 5
    return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(_role_in(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold(messages: list[list], kind: str, turn, role: str, text: str) -> None:
    """Apply one event to the messages so far, each held as [turn, role, pieces of text]."""
    at = None if kind == "message" else next((i for i in range(len(messages) - 1, -1, -1) if messages[i][0] == turn), None)
    if at is None:
        if kind != "regenerate":
            messages.append([turn, role, [text]])
    elif kind == "delta":
        messages[at][2].append(text)
    elif kind == "edit":
        messages[at][2] = [text]
    elif kind == "regenerate":
        messages[at][2] = []
        del messages[at + 1:]


_FORMATTED = "conv_id long, n_turns long, formatted string, loss_mask array<struct<start: long, end: long>>"
_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
    ("loss_mask", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def format_events(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, kind, turn, role, text) and render each conversation.

    Events are sorted in each partition and folded as they stream by, so a task holds one
    conversation at a time. A conversation is one output value and has to fit in a row. Null role or
    text counts as empty; events of equal ``seq`` apply in the order of turn, role and text; a
    conversation without messages gives no turns; rows without a conv_id form one conversation.
    """
    ordered = (
        events.select("conv_id", "seq", "kind", "turn", F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "seq", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(done: list[tuple[int | None, list]]) -> pa.RecordBatch:
            rows = []
            for conv, messages in done:
                turns = [(role, "".join(pieces)) for _, role, pieces in messages]
                formatted, mask = render(turns)
                rows.append({"conv_id": conv, "n_turns": len(turns), "formatted": formatted,
                             "loss_mask": [{"start": a, "end": b} for a, b in mask]})
            return pa.RecordBatch.from_pylist(rows, schema=_ARROW)

        current, messages, done, size = None, None, [], 0
        for batch in batches:
            for conv, _, kind, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if messages is None or conv != current:
                    if messages is not None:
                        done.append((current, messages))
                    if size > 4_000_000:
                        yield flush(done)
                        done, size = [], 0
                    current, messages = conv, []
                fold(messages, kind, turn, role, text)
                size += len(text)
        if messages is not None:
            yield flush([*done, (current, messages)])

    return ordered.mapInArrow(run, _FORMATTED)


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log: each row is a whole message."""
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text"
    )


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what reads back from formatted conversations: of all turns, and of the text under
    the loss mask. They show that the format loses nothing."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_back(text)
                loss = "".join(unescape(text[m["start"]:m["end"]]) for m in row["loss_mask"])
                rows.append((
                    row["conv_id"], len(turns),
                    hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text),
                ))
            columns = list(zip(*rows)) or [[]] * 6
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return formatted.mapInArrow(run, schema)

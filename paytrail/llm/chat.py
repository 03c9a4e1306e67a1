"""Format conversations for training and mark which text counts for the loss.

A template declares the control strings, the roles that are learned and which
role may follow which.  Each turn becomes a few text segments with a loss flag.
Control strings inside a text or a role name are escaped reversibly, so the
formatted text always reads back as the conversation it came from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = "conv_id long, turn long, role string, fits boolean, segments array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class Template:
    """Control strings, learned roles and the allowed order of turns.

    ``follows`` is a finite-state machine: the last role (``None`` at the
    start) maps to the roles that may come next.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    escape: str = "\\"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(
        default_factory=lambda: {
            None: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def __post_init__(self) -> None:
        marks = (self.start, self.message, self.end)
        if len(self.escape) != 1 or any(len(m) < 2 or self.escape in m for m in marks):
            raise ValueError("control strings need two characters or more and no escape sign")
        if any(b.startswith(a[k:]) or a[k:].startswith(b) for a in marks for b in marks for k in range(1, len(a) - 1)):
            raise ValueError("control strings may not overlap")

    def _found(self, count: str) -> str:
        sign = re.escape(self.escape)
        return "(?=" + "|".join(f"{re.escape(m[0])}{sign}{count}{re.escape(m[1:])}" for m in (self.start, self.message, self.end)) + ")"

    def escaped(self, text: str) -> str:
        """``text`` with an escape sign after the first character of each control string, escaped ones included."""
        return re.sub(self._found("*") + "(.)", lambda m: m[1] + self.escape, text)

    def unescaped(self, text: str) -> str:
        """Undo :meth:`escaped`."""
        return re.sub(self._found("+") + "(.).", lambda m: m[1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The formatted turn in pieces, each with its loss flag."""
        head, body = f"{self.start}{self.escaped(role)}{self.message}", self.escaped(text)
        if role in self.learned:
            return [(head, False), (body, True), (self.end, False)]
        return [(head + body + self.end, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        head, _, body = turn.removeprefix(self.start).removesuffix(self.end).partition(self.message)
        return self.unescaped(head), self.unescaped(body)


def format_conversations(conversations: DataFrame, template: Template) -> DataFrame:
    """One row for each turn, in order, with its text segments and their loss flags.

    Turns are taken by ``turn``; equal numbers by role, then text; repeated rows
    stay.  Null roles and texts count as empty.  ``fits`` is false where the
    role may not follow the one before it: the turn is still formatted, and the
    caller decides.  Rows of a conversation stay together, in order, in one
    partition; they pass one by one, so a very long one needs no more memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, state, begun = None, None, False
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if not begun or r["conv_id"] != last_id:
                    last_id, state, begun = r["conv_id"], None, True
                role, text = r["role"] or "", r["text"] or ""
                fits = role in template.follows.get(state, ())
                state = role
                segments = [{"text": t, "loss": on} for t, on in template.segments(role, text)]
                rows.append({"conv_id": r["conv_id"], "turn": r["turn"], "role": role, "fits": fits, "segments": segments})
            yield pa.RecordBatch.from_pylist(rows, schema=_TYPES)

    c = conversations
    turns = c.select(c["conv_id"].cast("long"), c["turn"].cast("long"), c["role"].cast("string"), c["text"].cast("string"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SEGMENTS)


_TYPES = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("fits", pa.bool_())]
    + [("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))]
)


def conversation_digests(formatted: DataFrame, template: Template) -> DataFrame:
    """Read formatted turns back and digest each conversation, to prove that nothing was lost.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the
    text under the loss mask, ``formatted_chars`` the formatted text's length.
    ``ordered`` tells whether every turn fits the template's order.  Expects
    rows as :func:`format_conversations` deals and sorts them.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, ordered boolean"
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list | None = None

        def ended(x: list) -> list:
            return [x[0], x[1], x[2].hexdigest(), x[3], x[4].hexdigest(), x[5], x[6]]

        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if now is None or r["conv_id"] != now[0]:
                    if now:
                        done.append(ended(now))
                    now = [r["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                turn = "".join(s["text"] for s in r["segments"])
                role, text = template.read(turn)
                learned = "".join(template.unescaped(s["text"]) for s in r["segments"] if s["loss"])
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(turn)
                now[6] &= r["fits"]
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], schema=_DIGEST_TYPES)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(names, ended(now)))], schema=_DIGEST_TYPES)

    return formatted.mapInArrow(run, schema)


_DIGEST_TYPES = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
    + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("ordered", pa.bool_())]
)

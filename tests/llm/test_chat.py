"""Chat formatting reads back exactly; turn order is checked."""

from __future__ import annotations

import hashlib
import random

import pytest

from paytrail.llm.chat import Template, conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_escaping_is_reversible():
    t, rng = Template(), random.Random(3)
    parts = ["<|start|>", "<|end|>", "<\\|end|>", "<|message|>", "<", "|", "\\", "\n", "ok", "|>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        role = "".join(rng.choices(parts, k=rng.randint(0, 3)))
        assert t.read("".join(s for s, _ in t.segments(role, text))) == (role, text)
        assert not any(m in t.escaped(text) for m in (t.start, t.message, t.end))


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        Template(start="abcd", message="bcde")


def test_digests(spark):
    # made-up chat turns
    rows = [
        (1, 1, "assistant", "b<|end|>"), (1, 0, "user", "a"), (1, 2, "user", None), (1, 3, "assistant", "é"),
        (2, 0, "assistant", "first"), (3, 0, None, None), (None, 0, "user", "x"), (4, 0, "user", "same"), (4, 0, "user", "same"),
    ]
    t = Template()
    got = {r.conv_id: r for r in conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA), t), t).collect()}
    assert len(got) == 5
    assert got[1].turns_sha256 == hashlib.sha256("user\na\nassistant\nb<|end|>\nuser\n\nassistant\né\n".encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].ordered) == (4, 9, True)
    assert got[1].loss_sha256 == hashlib.sha256("b<|end|>é".encode()).hexdigest()
    assert not got[2].ordered and not got[3].ordered and got[4].n_turns == 2 and not got[4].ordered


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA), Template()), Template()).count() == 0

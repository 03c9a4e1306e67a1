"""Shards against a plain search over all contiguous splits."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest

from paytrail.llm.shards import assign_shards
from tests.llm.support import ODD_TEXTS, documents


def best_capacity(sizes: list[int], shards: int) -> int:
    """The smallest possible largest run when ordered sizes are cut into ``shards`` runs."""
    cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_smallest_capacity(spark, seed):
    rng = random.Random(seed)
    texts = [chr(97 + i) * rng.randint(1, 60) for i in range(14)]
    texts += rng.choices(texts, k=12)
    rows = assign_shards(documents(spark, texts), 4).collect()
    loads, homes, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in rows:
        text = texts[r.doc_id]
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text.encode()))
        loads[r.shard] += r["size"]
        homes[text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(len(x) == 1 for x in homes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    groups = Counter()
    for t in texts:
        groups[t] += len(t) + 1
    assert max(loads.values()) == best_capacity(sorted(groups.values(), reverse=True), 4)


def test_hot_group_and_odd_texts(spark):
    texts = ODD_TEXTS[:12] + ["copy of one text"] * 400 + [f"other text number {i}" for i in range(300)]
    rows = assign_shards(documents(spark, texts), 8).collect()
    own = {r.shard for r in rows if texts[r.doc_id] == "copy of one text"}
    loads = Counter()
    for r in rows:
        loads[r.shard] += r["size"]
    rest = [n for s, n in loads.items() if s not in own]
    assert len(own) == 1 and len(rest) == 7 and max(rest) - min(rest) < 200


def test_few_or_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    assert [r.slot for r in assign_shards(documents(spark, ["a"]), 8).collect()] == [0]

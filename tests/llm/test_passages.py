"""Shared passages against brute force over all 50-word windows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from paytrail.llm.passages import shared_passages, without_repeats
from tests.llm.support import ODD_TEXTS, documents


def corpus(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(800)]
    passages = [rng.choices(vocabulary, k=n) for n in (20, 49, 50, 51, 60, 80, 150, 400)]
    texts = []
    for k in range(120):
        words = rng.choices(vocabulary, k=rng.choice([5, 60, 300, 900]))
        for p in rng.sample(passages, rng.choice([0, 1, 2])) + [passages[4]] * (k % 2):
            words += p + rng.choices(vocabulary, k=rng.randint(10, 60))
        texts.append(" ".join(words))
    own = rng.choices(vocabulary, k=70)
    return texts + [" ".join(own + own)] + texts[:4] + [texts[5].upper()] + ODD_TEXTS


def covered_by_brute_force(texts: list[str | None]) -> dict[int, set[int]]:
    where = defaultdict(set)
    split = [(t or "").lower().split() for t in texts]
    for d, words in enumerate(split):
        for i in range(len(words) - 49):
            where[tuple(words[i : i + 50])].add((d, i))
    out = defaultdict(set)
    for found in where.values():
        if len({d for d, _ in found}) > 1:
            for d, i in found:
                out[d].update(range(i, i + 50))
    return out


@pytest.mark.parametrize("group", [200_000, 10])
def test_all_shared_words_are_found(spark, group):
    texts = corpus(group)
    docs = documents(spark, texts)
    found = shared_passages(docs, group).cache()
    got = defaultdict(set)
    for r in found.collect():
        got[r.doc_id].update(range(r.start, r.end))
        assert r.first_doc <= r.doc_id
    assert got == covered_by_brute_force(texts)
    left = {r.doc_id: r.text for r in without_repeats(docs, found).collect()}
    assert len(left) == len(texts) and not covered_by_brute_force([left[i] for i in range(len(texts))])
    # what is cut from one document stands in an earlier one
    seen: set[str] = set()
    for i, t in enumerate(texts):
        seen.update((left[i] or "").lower().split())
        assert set((t or "").lower().split()) <= seen
    assert all(left[i] == texts[i] for i in range(len(texts)) if i not in got)


def test_no_documents(spark):
    none = documents(spark, [])
    assert shared_passages(none).count() == 0
    assert without_repeats(none, shared_passages(none)).count() == 0


def test_rows_that_repeat_an_id_all_stay(spark):
    words = [f"w{i}" for i in range(200)]
    shared = " ".join(words[:80])
    rows = [(1, shared + " first end"), (2, "second " + shared), (2, "second " + shared), (None, shared), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_repeats(docs, shared_passages(docs))
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame([rows[0], (2, "second "), (2, "second "), rows[3], rows[4]], docs.schema).collect()))

"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paytrail.llm import words as W
from paytrail.llm.near_duplicates import BANDS, ROWS, _hub_pairs, components, estimate, near_duplicates, registers, without_near_duplicates
from tests.llm.support import ODD_TEXTS, documents


def shingle_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    for c in "\t\n\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(texts: list[str | None], percent: int) -> dict[int, int]:
    sets, parent = [shingle_set(t) for t in texts], list(range(len(texts)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i: top(i) for i in range(len(texts))}


def corpus(seed: int) -> list[str | None]:
    """A large group whose members have few or many changes, smaller groups, copies and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(5000)]

    def changed(words: list[str], n: int) -> str:
        words = list(words)
        for _ in range(n):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    base = rng.choices(vocabulary, k=140)
    texts = [changed(base, rng.randint(1, 7)) for _ in range(300)]
    for _ in range(60):
        own = rng.choices(vocabulary, k=rng.choice([6, 30, 100, 700]))
        texts += [changed(own, rng.randint(0, max(1, len(own) // 40))) for _ in range(rng.randint(1, 5))]
    texts += [texts[0].upper()] * 5 + texts[300:320] + ODD_TEXTS
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_equal_brute_force(spark, percent):
    texts = corpus(percent)
    groups = near_duplicates(documents(spark, texts), percent).cache()
    rows = {r.doc_id: r for r in groups.collect()}
    assert {k: r.component_id for k, r in rows.items()} == brute_force(texts, percent)
    assert all(r.n_shingles == len(shingle_set(texts[k])) and r.kept == (k == r.component_id) for k, r in rows.items())
    left = without_near_duplicates(documents(spark, texts), groups)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(brute_force(texts, percent).values()))


def test_pairs_unlike_the_hub_of_every_bucket_they_share(spark):
    """Texts mixed from common passages share each bucket with a busier text that is like neither."""
    rng = np.random.default_rng(3)
    one = rng.integers(0, 60000, BANDS * ROWS)
    other = one.copy()
    other[60::ROWS] += 1  # equal in the first 12 bands only
    found = [one, other]
    for band in range(12):
        hub = rng.integers(0, 60000, BANDS * ROWS)
        hub[band * ROWS : (band + 1) * ROWS] = one[band * ROWS : (band + 1) * ROWS]
        crowd = rng.integers(0, 60000, (80, BANDS * ROWS))
        crowd[:, -ROWS:] = hub[-ROWS:]
        found += [hub, *crowd]
    rows = [(i, 1000, x.astype(np.uint16).tobytes()) for i, x in enumerate(found)]
    sketches = spark.createDataFrame(rows, "doc_id long, n_shingles long, registers binary")
    assert {(r.hub, r.doc_id) for r in _hub_pairs(sketches, 80).collect()} == {(0, 1)}


def test_estimates_follow_the_similarity():
    rng = np.random.default_rng(1)
    for share in (0.5, 0.8, 0.95):
        sets = []
        for _ in range(40):
            common, own = W.mix(rng.integers(0, 1 << 62, 1000)), W.mix(rng.integers(0, 1 << 62, 2000))
            k = round(1000 * (1 - share) / share / 2)
            sets.append((np.concatenate([common, own[:k]]), np.concatenate([common, own[1000 : 1000 + k]])))
        a, b = (np.array([registers(s[i]) for s in sets]) for i in (0, 1))
        n = np.array([len(s[0]) for s in sets], float)
        assert abs(estimate(a, b, n, n).mean() - share) < 0.03


def test_merged_sketches_are_sketches_of_the_union():
    values = W.mix(np.arange(5000))
    assert (np.maximum(registers(values[:3000]), registers(values[2000:])) == registers(values)).all()


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long")
    got = {r.doc_id: r.component_id for r in components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_rows_without_an_id_come_back(spark):
    docs = spark.createDataFrame([(None, "one two three four five six"), (None, None), (1, "one two three four five six"), (2, "one two three four five six")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(0, 0, None, True), (0, 2, None, True), (1, 2, 1, True), (2, 2, 1, False)]

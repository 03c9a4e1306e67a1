"""Phrases against a plain count over all texts.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from paytrail.llm import collocations
from tests.llm.support import ODD_TEXTS

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows: list[tuple[str | None, str | None]], longest: int, least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        found = {k: v for k, v in f.items() if len(k) > 1 and v >= least}
        covered = set()
        for k, v in found.items():
            inner = {k[i : i + m] for m in range(2, len(k)) for i in range(len(k) - m + 1)}
            covered |= {x for x in inner if 100 * v >= 50 * found[x]}
        kept = []
        for k, a in found.items():
            if k not in covered:
                score, _, l, r = min((1_000_000 * a * a // (f[k[:c]] * f[k[c:]]), c, f[k[:c]], f[k[c:]]) for c in range(1, len(k)))
                kept.append((-score, -a, " ".join(k).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, lang, t, "clash", 1) for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string, phrase string, times int")


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, longest):
    rng = random.Random(longest)
    words = ["red", "Green", "blue", "ein", "über", "ÜBER", "x", "a-b", " ", "é|", "(so)"]
    gaps = [" ", " ", " ", " ", " ", "  ", "\t", " \t ", ", ", ". ", "\n", "\r\n", "!?", " ; "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 90))) for _ in range(400)]
    rows = [(rng.choice(["en", "de", None, "en"]), t) for t in texts + ODD_TEXTS] + [("en", "one shared passage of some words, all the same")] * 50
    got = collocations.collocations(table(spark, rows).repartition(5), longest, least=10, top=60)
    assert {tuple(r) for r in got.collect()} == plain(rows, longest, 10, 60)


def test_long_runs_without_a_break(spark):
    rows = [("en", "same " * 5000), ("en", "a b c " * 3000), ("de", "one two"), (None, None)]
    got = {tuple(r) for r in collocations.collocations(table(spark, rows)).collect()}
    assert got == plain(rows, 3, 10, 2000) and got


def test_large_counts_stay_exact(spark):
    # counts of this size come from trillions of words; products pass 64 bits
    counts = [("en", "", 0, 90_000_000_000_000), ("en", "a", 1, 40_000_000_000_001), ("en", "b", 1, 30_000_000_000_007), ("en", "a b", 2, 20_000_000_000_003)]
    found = collocations.best_phrases(spark.createDataFrame(counts, "lang string, phrase string, size int, times long"), 50, 10).collect()
    assert [r.score for r in found] == [1_000_000 * 20_000_000_000_003**2 // (40_000_000_000_001 * 30_000_000_000_007)]


def test_empty_table(spark):
    assert collocations.collocations(table(spark, [("en", "x")]).where("false")).count() == 0

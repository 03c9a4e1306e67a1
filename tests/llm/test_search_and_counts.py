"""Token counts and leak search against brute force."""

from __future__ import annotations

import random

from paytrail.llm.decontaminate import find_leaks, without_leaks
from paytrail.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.support import ODD_TEXTS, documents, tokenizer


def splits(word: str):
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        for rest in splits(word[k:]):
            yield [word[:k], *rest]


def test_counts_equal_all_splits_tried():
    rng = random.Random(2)
    scores = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.randint(1, 9) for _ in range(25)}
    counter = UnigramCounter(scores)
    unknown = min(scores.values()) - 10_000_000
    words = ["".join(rng.choices("abcd", k=rng.randint(0, 9))) for _ in range(400)]
    for word, got in zip(words, counter.counts(words)):
        known = ([p for p in s] for s in splits(word) if all(p in scores or len(p) == 1 for p in s))
        assert got == -max((sum(scores.get(p, unknown) for p in s), -len(s)) for s in known)[1], word


def test_count_tokens_of_odd_texts(spark):
    rows = {r.doc_id: r for r in count_tokens(documents(spark, ODD_TEXTS), tokenizer("piece_bpe_32k.model")).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert [rows[i].n_tokens for i in range(4)] == [0, 0, 0, 0]
    assert rows[5].n_tokens == rows[6].n_tokens >= rows[5].n_words == 2
    assert rows[13].n_words == 6000 and rows[13].n_tokens % 3000 == 0


def grams(text: str | None, width: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def test_leaks_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in [1, 3, 4, 5, 6, 7, 9, 12, 20, 40, 60, 90, 200] * 3] + [None, "", items_twice := "One two three four five SIX"]
    texts = []
    for n in [30, 300, 3000, 12000] * 8:
        words = rng.choices(vocabulary, k=n)
        for item in rng.sample([x for x in items if x], 2):
            own = item.upper().split()
            if len(own) > 30:
                own[rng.randrange(len(own))] = "changed"
            at = rng.randrange(n)
            words[at:at] = own
        texts.append(" ".join(words))
    texts += ODD_TEXTS + [items_twice.lower()] * 2
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = find_leaks(documents(spark, texts), bench)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    wanted = set()
    for i, item in enumerate(items):
        width = min(5, len((item or "").split()))
        own = grams(item, width) if width else set()
        wanted |= {(d, i) for d, t in enumerate(texts) if own and len(own & grams(t, width)) >= 0.8 * len(own)}
    assert got == wanted and len(wanted) > 60
    kept = {r.doc_id for r in without_leaks(documents(spark, texts), found).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in wanted}


def test_leaks_of_empty_tables(spark):
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    docs = documents(spark, ["a b c d e f"])
    assert find_leaks(docs.where("false"), bench).count() == 0
    assert find_leaks(docs, bench.where("false")).count() == 0
    assert find_leaks(docs, bench).count() == 1

"""Text measures and the word model against plain Python, and the stages together."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paytrail.llm import quality
from paytrail.llm.quality import BITS, _discounts, judge, measure, pack, unpack
from tests.llm.support import ODD_TEXTS, documents


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def corpus() -> list[str | None]:
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices(["ta", "ri", "no", "sel", "um", "ke"], k=rng.randint(1, 4))) for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(55, 300))) for _ in range(200)]
    texts += ["\n".join([" ".join(rng.choices(vocabulary, k=6))] * 3 + ["tail | # of line"] * 2) for _ in range(20)]
    texts += ["".join(chr(rng.randrange(33, 126)) + " " * (rng.random() < 0.2) for _ in range(900)) for _ in range(5)]
    return texts + ODD_TEXTS


def test_measures_and_verdicts(spark):
    texts = corpus()
    rows = {r.doc_id: r for r in judge(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text), text
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    assert all(rows[i].kept for i in range(200)), "ordinary texts stay"
    assert not any(rows[i].kept for i in range(220, 225)), "random characters go"


def test_repeats_are_counted_within_each_text(spark):
    # the last words of one made-up text and the first of the next form a window that the next text has as well
    texts = ["a b c", "a b x y z a b c a", "b c a b", *["p q", "r p q r"] * 40]
    for r in judge(documents(spark, texts).coalesce(1)).collect():
        assert r.n_repeat_words == expected(texts[r.doc_id])[-1], texts[r.doc_id]


def test_tables_without_a_word_and_without_rows(spark):
    docs = documents(spark, [None, "", " \n\t", "\n\n"])
    assert {(r.n_words, r.nats, r.base_failed, r.kept) for r in judge(docs).collect()} == {(0, None, True, False)}
    assert judge(docs.where("false")).count() == 0
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_shared_passages):
        assert stage(spark, docs.where("false"), "").count() == 0


def plain_surprises(texts: list[str | None]) -> list[tuple[float, float] | None]:
    """Mean surprise of each text's words in their order and alone, from dictionaries of whole words."""
    pairs = [list(zip(["", *words], words)) for words in (re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts)]
    counts = Counter(p for own in pairs for p in own)
    n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    cut = _discounts([float(x) for x in n])
    total, left, before = Counter(), Counter(), Counter()
    for (a, b), c in counts.items():
        total[a] += c
        left[a] += cut[min(c, 3)]
        before[b] += 1
    known = {b: (c - cut[1]) / sum(before.values()) for b, c in before.items()}
    rest = (1 - sum(known.values())) / (1 << BITS)

    def surprise(a: str, b: str) -> float:
        others = counts[a, b] - 1
        share = left[a] / total[a] if total[a] else 1
        return -math.log(max(others - cut[min(others, 3)], 0) / max(total[a], 1) + share * (known[b] + rest))

    return [(sum(surprise(*p) for p in own) / len(own), -sum(math.log(known[b] + rest) for _, b in own) / len(own)) if own else None for own in pairs]


@pytest.mark.parametrize(("frequent", "owned"), [(1 << 20, 40 << 20), (300, 3_000)])
def test_surprises_equal_a_plain_model(spark, monkeypatch, frequent, owned):
    monkeypatch.setattr(quality, "FREQUENT", frequent)
    monkeypatch.setattr(quality, "OWNED", owned)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(80)], k=rng.randint(1, 90))) for _ in range(150)]
    texts += ["one pair " * 400, "once", None, "", " \n"]
    got = {r.doc_id: r for r in measure(documents(spark, texts).repartition(3)).collect()}
    for i, expect in enumerate(plain_surprises(texts)):
        assert (got[i].nats, got[i].word_nats) == (pytest.approx(expect, abs=2e-6) if expect else (None, None)), texts[i]


def test_order_and_case_of_words_count(spark):
    rng = random.Random(4)
    after = {f"w{i}": [f"w{rng.randrange(300)}" for _ in range(4)] for i in range(300)}
    texts = []
    for _ in range(300):
        words = [rng.choice(list(after))]
        while len(words) < 120:
            words.append(rng.choice(after[words[-1]]))
        texts.append(" ".join(words))
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    rows = {r.doc_id: r for r in judge(documents(spark, [*texts, " ".join(shuffled), texts[1].upper()])).collect()}
    usual = max(rows[i].nats for i in range(300))
    assert rows[300].nats > usual + 1 and rows[301].nats > usual + 1
    assert not rows[300].kept and not rows[301].kept and all(rows[i].kept for i in range(300))


def test_languages_repeated_ids_and_other_columns(spark):
    text = " ".join(f"w{i * i % 97}" for i in range(80))
    # made-up rows; the extra columns have names that the operator uses itself
    rows = [(1, text, "en", 5), (1, text, None, 6), (None, text, "de", 7), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, nats int").withColumns({"row": F.lit("x"), "owner": F.lit("y")})
    found = judge(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in found) == [(0, 0), (0, 80), (1, 80), (1, 80)]


def test_packed_numbers_read_back():
    for values in ([], [0], [0, 255, 256], [1 << 39, 3, (1 << 40) - 1]):
        numbers = np.array(values, np.uint64)
        assert unpack(len(values), pack(numbers)).tolist() == values


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    texts = corpus()[:200]
    shared = " ".join(rng.choices(texts[0].split(), k=70))
    item = " ".join(rng.choices(texts[1].split(), k=25))
    fresh = [" ".join(rng.choices(" ".join(texts).split(), k=150)) for _ in range(3)]
    texts += [texts[2], texts[3] + " end", fresh[0] + " " + shared, fresh[1] + " " + shared, fresh[2] + " " + item, "too short", None]
    folder = str(tmp_path)
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(target := f"{folder}/{len(left)}")
        docs = spark.read.parquet(target)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert not {205, 206} & set(left[0]) and set(range(200)) <= set(left[0])
    assert not {200, 201} & set(left[1]) and set(range(200)) <= set(left[1])
    assert sum(shared in t for t in left[2].values()) == 1
    assert 204 in left[2] and 204 not in left[3] and len(left[3]) == len(left[2]) - 1
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids == set(left[3])

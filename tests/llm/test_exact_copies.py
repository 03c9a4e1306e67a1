"""Exact copies against a plain dictionary of texts, and the fingerprint code's round trip."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paytrail.llm import exact_copies
from tests.llm.support import ODD_TEXTS, documents


@pytest.mark.parametrize("n, top", [(1, 1), (1, 1 << 61), (5, 6), (1000, 1001), (3000, 1 << 20), (3000, 1 << 61)])
def test_fingerprint_code_round_trip(n, top):
    values = np.unique(np.random.default_rng(n).integers(0, top, n))
    low, data = exact_copies.golomb_encode(values)
    assert exact_copies.golomb_decode(len(values), low, data).tolist() == values.tolist()
    assert len(data) < len(values) * (max(0, np.log2(top / len(values))) + 3) / 8 + 2


def test_groups_equal_a_plain_dictionary(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [f"made-up text {rng.randint(0, 1500)}" for _ in range(3000)] + ["hot text"] * 2000 + ["hot text ", "Hot text"]
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    got = exact_copies.exact_copies(documents(spark, texts).repartition(7)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        text = texts[r.doc_id] or ""
        own = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_rows_without_an_id_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a"), (None, "a"), (3, "b"), (None, "b"), (5, "c"), (5, "c"), (5, "d"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash")).withColumn("count", F.lit(1))
    got = exact_copies.exact_copies(docs).collect()
    sha = {hashlib.sha256(t.encode()).hexdigest(): t for t in "abcde"}
    found = sorted((sha[r.text_sha256], r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got)
    b_c_d_e = [("b", 0, 3, 2, False), ("b", 3, 3, 2, True), ("c", 5, 5, 2, False), ("c", 5, 5, 2, True), ("d", 5, 5, 1, True), ("e", 0, 0, 1, True)]
    assert found == [("a", 0, 0, 2, False), ("a", 0, 0, 2, True), *b_c_d_e]
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, ["x", "y", "x", None, ""])
    assert sorted((r.doc_id, r.source) for r in exact_copies.without_exact_copies(docs).collect()) == [(i, "made-up") for i in (1, 2, 4)]

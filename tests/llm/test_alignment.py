"""Token alignment against a plain version that uses both tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from paytrail.llm import alignment
from tests.llm.support import ODD_TEXTS, documents, tokenizer

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain(texts: list[str | None]) -> tuple[list[list[tuple[list[int], list[int]]]], dict[int, tuple]]:
    first, second = tokenizers.Tokenizer.from_file(tokenizer(A)), sentencepiece.SentencePieceProcessor(model_file=tokenizer(B))
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    back = {chr(b): b for b in shown} | dict(zip(map(chr, range(256, 400)), [b for b in range(256) if b not in shown]))
    all_groups = []
    for t in texts:
        a_ids = first.encode(" " + t, add_special_tokens=False).ids if t else []
        b_ids = second.encode(t) if t else []
        a = [bytes(back[c] for c in first.id_to_token(i)) for i in a_ids]
        b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        groups: list[tuple[list[int], list[int]]] = []
        if t and b"".join(a) == b"".join(b) == f" {t}".encode():
            i = j = a_end = b_end = 0
            while i < len(a):
                own: tuple[list[int], list[int]] = ([], [])
                while not own[0] or a_end != b_end:
                    if a_end <= b_end:
                        own[0].append(a_ids[i])
                        a_end, i = a_end + len(a[i]), i + 1
                    else:
                        own[1].append(b_ids[j])
                        b_end, j = b_end + len(b[j]), j + 1
                groups.append(own)
        all_groups.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in all_groups]
    held = Counter(pair for own in links for pair in own)
    best: dict[int, int] = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    out = {}
    for i, (groups, own) in enumerate(zip(all_groups, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        n_best = sum(n for p, n in own.items() if held[p] == best[p[0]])
        n_a, n_b = (sum(len(g[k]) for g in groups) for k in (0, 1))
        out[i] = (i, n_a, n_b, len(groups), own.total(), n_best, sum(n * held[p] for p, n in own.items()), digest)
    return all_groups, out


def texts() -> list[str | None]:
    parts = ["a", "the", " ", "  ", "\n", "é", "中文", "ing", ".", ",", "'s", "23", "\t", "<s>", "<0x0A>", "er", "tion", "aaaa", "=", " ", "!!", "😀"]
    rng = random.Random(7)
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)] + [" lead", "a▁b", "aa" * 700 + " b", "\r\n" * 9]


def test_figures_equal_the_plain_version(spark):
    _, expected = plain(texts())
    docs = documents(spark, texts()).withColumnsRenamed({"source": "pair", "n_chars": "block"}).repartition(5)
    got = {r.doc_id: tuple(r) for r in alignment.alignment_digests(docs, tokenizer(A), tokenizer(B)).collect()}
    assert got == expected


def test_groups_equal_the_plain_version(spark):
    groups, _ = plain(texts())
    for r in alignment.aligned_groups(documents(spark, texts()), tokenizer(A), tokenizer(B)).collect():
        assert [(g.a, g.b) for g in r.groups] == groups[r.doc_id]
        starts = [g.start for g in r.groups]
        assert starts == sorted(set(starts)) and starts[:1] in ([], [0])


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two")], "doc_id long, text string")
    got = alignment.alignment_digests(docs, tokenizer(A), tokenizer(B)).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 4, 4]
    assert {r.count_sum for r in got} == {3 * got[0].n_links}
    assert alignment.alignment_digests(docs.where("false"), tokenizer(A), tokenizer(B)).count() == 0


def test_each_stored_row_has_its_own_file(spark, scratch):
    docs = documents(spark, ["alpha beta " * 770_000, "gamma"]).coalesce(1)
    alignment.store_links(docs, f"{scratch}/links", tokenizer(A), tokenizer(B))
    stored = spark.read.parquet(f"{scratch}/links").groupBy("_metadata.file_path").count().collect()
    assert [r["count"] for r in stored] == [1, 1]

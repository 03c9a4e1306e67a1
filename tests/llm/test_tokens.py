"""Encoders against the tokenizer libraries, and token files read back."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from paytrail.llm import pieces, token_files
from tests.llm.support import ODD_TEXTS, documents, tokenizer

MODEL, BYTE_LEVEL = "piece_bpe_32k.model", "byte_bpe_50k.json"


def texts() -> list[str | None]:
    parts = ["<|endoftext|>", "a", "the", " ", "  ", "\n", "é", "▁", "中", "ing", ".", ",", "'s", "23", "\t", "<s>", "er", "tion", "aaaa", "=", " ", "!!"]
    rng = random.Random(5)
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(2000)]


def test_piece_ids_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer(MODEL))
    docs = documents(spark, texts())
    got = {r.doc_id: r.ids for r in pieces.encode_pieces(docs, tokenizer(MODEL)).collect()}
    assert got == {i: library.encode(t or "") for i, t in enumerate(texts())}
    back = {r.doc_id: r.text for r in pieces.decode_pieces(pieces.encode_pieces(docs, tokenizer(MODEL)), tokenizer(MODEL)).collect()}
    assert back == {i: library.decode(library.encode(t or "")) for i, t in enumerate(texts())}


def test_digests_of_ids_and_decoded_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer(MODEL))
    for r in pieces.round_trip_digests(documents(spark, ODD_TEXTS), tokenizer(MODEL)).collect():
        ids = library.encode(ODD_TEXTS[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.fixture(scope="module")
def token_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tokens") / "set")
    token_files.write_token_files(documents(spark, texts()), folder, tokenizer(BYTE_LEVEL), 2)
    return folder


def test_token_files_round_trip(spark, token_folder):
    library = tokenizers.Tokenizer.from_file(tokenizer(BYTE_LEVEL))
    start = 0
    rows = sorted(token_files.token_checksums(spark, token_folder).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts())))
    for r, t in zip(rows, texts()):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), t
        start += len(ids)


def test_single_documents_can_be_read(spark, token_folder):
    library = tokenizers.Tokenizer.from_file(tokenizer(BYTE_LEVEL))
    got = {r.doc_id: r.ids for r in token_files.read_documents(spark, token_folder, [1, 5]).collect()}
    assert got == {1: [2], 5: [*library.encode("two words").ids, 2]}


def test_empty_table(spark, scratch):
    none = documents(spark, ["x"]).where("false")
    assert pieces.round_trip_digests(none, tokenizer(MODEL)).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", tokenizer(BYTE_LEVEL), 2)
    assert token_files.token_checksums(spark, f"{scratch}/none").count() == 0


def test_dictionary_sample_reaches_the_end_of_long_documents():
    ids = np.arange(100_003)
    found = token_files._spread(ids)
    assert found[0][0] == 0 and found[-1][-1] == ids[-1] and sum(map(len, found)) == 8000
    assert max(b[0] - a[-1] for a, b in zip(found, found[1:])) < 15_000
    assert [x.tolist() for x in token_files._spread(ids[:8000])] == [ids[:8000].tolist()]

"""SentencePiece encoding from a prefix table, and decoding.

For a merge-type (BPE) model every prefix of a text has one possible last
token: the one that matches there and doesn't merge with the last token of
what stands before it.  An automaton finds all vocabulary matches; the table of
last tokens is filled for all distinct words of a batch at once, one position
after another; reading it backwards gives the ids.

Work is done once for each distinct word, as no piece of the vocabulary holds a
blank after another character.  The model is public and only read; nothing is
trained.  Nulls and empty texts give no ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from paytrail.llm import words as W
from paytrail.llm.segments import SegmentTable, ship

BLANK = "▁"
_FIRST = np.uint64(0xD6E8FEB86659FD93)
_GROUP = 50_000


class PrefixTable:
    """Encodes words with the merges of a SentencePiece BPE model.

    Runs of blanks are merged after everything else and from the left, as
    their pieces share the lowest score; they are counted apart.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = n = sp.vocab_size()
        plain = [i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self._ids = {sp.id_to_piece(i): i for i in plain}
        self._bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._blanks = {len(p): i for p, i in self._ids.items() if not p.strip(BLANK)}
        self._runs: dict[int, list[int]] = {}
        ranked = sorted((i for p, i in self._ids.items() if len(p) == 1 or p.strip(BLANK)), key=lambda i: (-sp.get_score(i), i))
        self._rank = {sp.id_to_piece(i): r for r, i in enumerate(ranked)}
        self._lengths = np.ones(n + 1, np.int64)
        self._build()

    def _last_merge(self, text: str) -> tuple[str, str] | None:
        """The two parts that merge last when ``text`` is encoded; none if it doesn't end as one token."""
        parts = list(text)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda k: self._rank.get(parts[k] + parts[k + 1], self.size))
            if parts[best] + parts[best + 1] not in self._rank:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def _build(self) -> None:
        made = {p: self._last_merge(p) if len(p) > 1 else None for p in self._rank}
        self._matches = ahocorasick.Automaton()
        never = self.size + 1
        right, left = {}, {}
        for p in sorted(self._rank, key=len):
            i = self._ids[p]
            if len(p) > 1 and made[p] is None:
                continue
            self._matches.add_word(p, i)
            self._lengths[i] = len(p)
            # tokens at each edge while the piece is being built, with the rank of the merge that ends each
            for edge, part in ((right, 1), (left, 0)):
                inner = edge[made[p][part]] if made[p] else []
                edge[p] = [(i, never), *((t, self._rank[p] if k == 0 else r) for k, (t, r) in enumerate(inner))]
        self._matches.make_automaton()
        deep = max(map(len, [*right.values(), *left.values()]))
        # the extra last row stands for a character that isn't in the vocabulary and merges with nothing
        self._edges = []
        for edge in (right, left):
            tokens, ends = np.full((self.size + 1, deep), self.size, np.int64), np.zeros((self.size + 1, deep), np.int64)
            for p, steps in edge.items():
                for k, (t, r) in enumerate(steps):
                    tokens[self._ids[p], k], ends[self._ids[p], k] = t, r
            self._edges.append((tokens, ends))
        merges = {}
        for p, r in self._rank.items():
            for k in range(1, len(p)):
                if p[:k] in right and p[k:] in right:
                    merges[self._ids[p[:k]] * (self.size + 1) + self._ids[p[k:]]] = r
        self._pairs = np.array(sorted(merges), np.int64)
        self._pair_ranks = np.array([merges[k] for k in self._pairs.tolist()], np.int64)
        self._seen, self._fits = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether token ``b`` after token ``a`` stays apart from it; the answers for recent pairs are kept."""
        key = a * (self.size + 1) + b
        slot = (W.mix(key) & np.uint64(len(self._seen) - 1)).astype(np.int64)
        new = np.flatnonzero(self._seen[slot] != key)
        if not len(new):
            return self._fits[slot]
        out = self._fits[slot]
        codes, back = np.unique(key[new], return_inverse=True)
        out[new] = self._test(codes // (self.size + 1), codes % (self.size + 1))[back]
        self._seen[slot[new]], self._fits[slot[new]] = key[new], out[new]
        # two new pairs may share a slot: the key and the answer of the last one stay, as both are written in order
        return out

    def _test(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        (right, right_ends), (left, left_ends) = self._edges
        fits = np.ones(len(a), bool)
        for i in range(right.shape[1]):
            for j in range(left.shape[1]):
                key = right[a, i] * (self.size + 1) + left[b, j]
                at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
                rank = self._pair_ranks[at]
                # a merge across the border comes first if neither edge has gone by then; on a tie the left one wins
                fits &= ~((self._pairs[at] == key) & (rank < right_ends[a, i]) & (rank <= left_ends[b, j]))
        return fits

    def _run(self, n: int) -> list[int]:
        """Ids of ``n`` blanks in a row: equal scores merge from the left."""
        if n not in self._runs:
            parts = [1] * n
            k = 0
            while k < len(parts) - 1:
                if parts[k] + parts[k + 1] in self._blanks:
                    parts[k : k + 2] = [parts[k] + parts[k + 1]]
                    k = max(0, k - 1)
                else:
                    k += 1
            if len(self._runs) > 10_000:
                self._runs.clear()
            self._runs[n] = [self._blanks[p] for p in parts]
        return self._runs[n]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces`` in a row, and how many each has."""
        ids, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        group, room = [], 0
        for p in pieces:
            group.append(p.replace(" ", BLANK))
            room += len(p)
            if len(group) >= _GROUP or room > 1 << 20:
                self._add(group, ids, counts)
                group, room = [], 0
        self._add(group, ids, counts)
        return np.concatenate(ids), np.concatenate(counts)

    def _add(self, group: list[str], ids: list, counts: list) -> None:
        plain = [p for p in group if p.rfind(BLANK) <= 0 and p != BLANK]
        got, n = self._encode(plain)
        if len(plain) < len(group):
            ready = iter(np.split(got, np.cumsum(n)[:-1]) if len(n) else [])
            parts = [next(ready) if p.rfind(BLANK) <= 0 and p != BLANK else self._with_blanks(p) for p in group]
            got, n = np.concatenate([np.empty(0, np.int64), *parts]), np.array([len(p) for p in parts], np.int64)
        ids.append(got)
        counts.append(n)

    def _with_blanks(self, text: str) -> np.ndarray:
        out: list[int] = []
        for blanks, rest in re.findall(f"({BLANK}*)([^{BLANK}]*)", text):
            n, own = len(blanks), []
            if rest:
                own = self._encode([BLANK * bool(n) + rest])[0].tolist()
                if n and own[0] == self._blanks[1]:
                    own = own[1:]
                elif n:
                    n -= 1
            out += self._run(n) + own
        return np.array(out, np.int64)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not pieces:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        text = "\n".join(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        found = np.fromiter(self._matches.iter(text), [("end", np.int64), ("id", np.int64)])
        ends, ids = found["end"], found["id"]
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.ones(len(codes), bool)
        inside[begins[1:] - 1] = False
        inside[ends[self._lengths[ids] == 1]] = False
        unknown = np.flatnonzero(inside)
        ends, ids = np.concatenate([ends, unknown]), np.concatenate([ids, np.full(len(unknown), self.size)])
        # the words advance together, one position at a time
        own = np.repeat(begins, sizes + 1)[: len(codes)]
        depth = ends - own[ends]
        order = np.argsort(depth, kind="stable")
        ends, ids = ends[order], ids[order]
        before = ends - self._lengths[ids]
        first = before < own[ends]
        last = np.full(len(codes), -1, np.int64)
        steps = np.concatenate([[0], np.cumsum(np.bincount(depth))])
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            fits = first[a:b].copy()
            rest = np.flatnonzero(~fits)
            if len(rest):
                fits[rest] = self._compatible(last[before[a:b][rest]], ids[a:b][rest])
            last[ends[a:b][fits]] = ids[a:b][fits]
        at, kept = begins + sizes - 1, np.zeros(len(codes), bool)
        at = at[sizes > 0]
        low = begins[sizes > 0]
        while len(at):
            kept[at] = True
            at = at - self._lengths[last[at]]
            on = at >= low
            at, low = at[on], low[on]
        where = np.flatnonzero(kept)
        out, word = last[where], np.searchsorted(begins, where, "right") - 1
        if (gap := out == self.size).any():
            spelled = [[self._bytes[x] for x in chr(c).encode("utf-8", "surrogatepass")] for c in codes[where[gap]].tolist()]
            width = np.ones(len(out), np.int64)
            width[gap] = [len(x) for x in spelled]
            out, word, gap = np.repeat(out, width), np.repeat(word, width), np.repeat(gap, width)
            out[gap] = [i for x in spelled for i in x]
        return out, np.bincount(word, minlength=len(pieces))


class PieceEncoder:
    """Encodes text columns with a prefix table and decodes ids with the model's library."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            model = f.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        table = PrefixTable(model)
        self._words = SegmentTable(lambda pieces: table.encode([p.decode("utf-8", "replace") for p in pieces]), np.int32)

    def encode(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and where each row's begin."""
        data, offsets = texts.data, texts.offsets
        blank = data == 32
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        if len(data) > 3 and (literal := (data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81)).any():
            begins[3:][literal] = False  # the text's own blank signs join the run of blanks
        full = offsets[:-1][np.diff(offsets) > 0]
        begins[full] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = W.hash_spans(data, starts, ends)
        opens = np.zeros(len(data), bool)
        opens[full] = True
        opens = opens[starts]
        hashes[opens] ^= _FIRST  # a text's first word gets a blank before it

        def piece(i: int) -> bytes:
            return b" " * int(opens[i]) + data[starts[i] : ends[i]].tobytes()

        return self._words.gather(self._words.find(hashes, piece), np.searchsorted(starts, offsets))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(name: str) -> PieceEncoder:
    """One encoder for each Python worker and model, as building its tables takes seconds."""
    if name not in _encoders:
        _encoders[name] = PieceEncoder(SparkFiles.get(name))
    return _encoders[name]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids``: the SentencePiece ids of each whole ``text``, without begin or end ids.

    Other columns are left out.  Null and empty texts have an empty list;
    repeated rows are encoded each.
    """
    name = ship(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for block in W.blocks(batch["text"]):
                ids, rows = encoder.encode(block)
                column = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch({"doc_id": W.part(batch["doc_id"], block), "ids": column})

    return W.texts_of(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` for the ``ids`` of :func:`encode_pieces`; null ids give an empty text."""
    name = ship(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(name).library
        for batch in batches:
            texts = [library.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded.select(encoded["doc_id"].cast("long"), encoded["ids"].cast("array<int>")).mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode each text and keep only digests of both, to compare runs and machines cheaply.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8) for each ``doc_id``.
    """
    name = ship(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        digits = [f",{i}".encode() for i in range(encoder.library.vocab_size())]
        widths = np.array([len(x) for x in digits])
        signs = np.array(digits).view(np.uint8).reshape(len(digits), -1)
        places = np.arange(signs.shape[1]) < widths[:, None]
        for batch in batches:
            for block in W.blocks(batch["text"]):
                ids, rows = encoder.encode(block)
                spelled, decoded = [], []
                for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                    own = ids[a:b]
                    spelled.append(hashlib.sha256(signs[own][places[own]].tobytes()[1:]).hexdigest())
                    decoded.append(hashlib.sha256(encoder.library.decode(own.tolist()).encode()).hexdigest())
                columns = {"doc_id": W.part(batch["doc_id"], block), "n_tokens": pa.array(np.diff(rows), pa.int64())}
                yield pa.record_batch(columns | {"ids_sha256": pa.array(spelled, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())})

    return W.texts_of(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

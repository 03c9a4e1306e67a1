"""Reject documents by simple text rules and by n-gram perplexity.

Spark counts all neighbouring word pairs of the corpus, each language for
itself, and a modified Kneser-Ney model made from the counts gives every
document two perplexities: that of its words in their order, and that of its
words alone, by the number of different words each one follows.  For each
language the usual ranges are taken from all its documents; texts outside
(garbled or foreign words, bare lists, a few words over and over) are rejected.

The pair counts grow with the corpus and never come together in one place.
Tasks send their pairs as sorted, packed codes to the owners of the codes'
ranges.  An owner holds its share of the model in sorted arrays, scores the
pairs that it gets and answers with the sums of many documents at once.  Only tables of
fixed size go to every task: what is known of each word class, and the few
pairs so frequent that their owners would be flooded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm import words as W
from paytrail.session import fresh_folder

#: Words fall into this many classes by hash; in very large corpora rare words share one. Class 0 is the start of a text.
BITS = 20
#: A pair that occurs once or more in this many bytes of text is scored where it occurs; there are half as many at most.
FREQUENT = 1 << 20
#: A task packs this many pairs together; an owner gets the pairs of about this many bytes of text.
PART, OWNED = 1 << 21, 40 << 20
#: Owners answer for stretches of 2 to the power of this many texts at a time.
STRETCH = 10

_CODES = np.uint64((1 << 2 * BITS) - 1)
_SPREAD = 0x9E3779B97F4A7C15 & int(_CODES)
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 2 * BITS))


def _code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Evenly spread codes of pairs of word classes."""
    return (before << np.uint64(BITS) | word) * np.uint64(_SPREAD) & _CODES


def _pair(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two classes behind each code."""
    pairs = (codes * _GATHER & _CODES).astype(np.int64)
    return pairs >> BITS, pairs & (1 << BITS) - 1


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers byte by byte, all lowest bytes first, compressed; most high bytes are alike."""
    size = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:size].tobytes())


def unpack(n: int, data: bytes) -> np.ndarray:
    """The ``n`` integers behind :func:`pack`."""
    out = np.zeros((n, 8), np.uint8)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(-1, n) if n else np.empty((0, 0), np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view("<u8")[:, 0].astype(np.uint64)


def _classes(hashes: np.ndarray, rows: np.ndarray, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word, and of the word before it in its text; equal words of two languages differ."""
    coded = pc.fill_null(langs, "").dictionary_encode()
    salts = np.array([zlib.crc32(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)
    counts = np.diff(rows)
    own = np.repeat(salts[coded.indices.to_numpy()], counts)
    word = np.uint64(1) + W.mix(hashes + own) % np.uint64((1 << BITS) - 1)
    before = np.concatenate([np.zeros(1, np.uint64), word])[:-1]
    before[rows[:-1][counts > 0]] = 0
    return before, word


class _Outbox:
    """Pairs that a task has met, sent in parts; each part has one message for each owner."""

    def __init__(self, owners: int, with_rows: bool):
        self._owners, self._with_rows = owners, with_rows
        self._codes, self._rows, self._held = [], [], 0

    def add(self, codes: np.ndarray, rows: np.ndarray) -> Iterator[dict[str, list]]:
        for at in range(0, len(codes), PART):
            self._codes.append(codes[at : at + PART])
            self._rows.append(rows[at : at + PART])
            self._held += len(self._codes[-1])
            if self._held >= PART:
                yield self.send()

    def send(self) -> dict[str, list]:
        names = ["owner", "n", "codes", "times", "base", "rows"]
        if not self._held:
            return {name: [] for name in names}
        codes, rows = np.concatenate(self._codes), np.concatenate(self._rows)
        self._codes, self._rows, self._held = [], [], 0
        order = np.argsort(codes, kind="stable")
        codes, base = codes[order], int(rows.min())
        rows = (rows - base)[order] if self._with_rows else None
        first = np.flatnonzero(np.diff(codes, prepend=codes[0] + np.uint64(1)))
        times, distinct = np.diff(first, append=len(codes)), codes[first]
        owner = (distinct * np.uint64(self._owners) >> np.uint64(2 * BITS)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        out: dict[str, list] = {name: [] for name in names}
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(distinct)]):
            end = int(first[b]) if b < len(first) else len(codes)
            row = [int(owner[a]), b - a, pack(np.diff(distinct[a:b], prepend=np.uint64(0))), pack(times[a:b]), base]
            for name, value in zip(names, [*row, None if rows is None else pack(rows[first[a] : end])]):
                out[name].append(value)
        return out


_MESSAGE = {"owner": pa.int32(), "n": pa.int32(), "codes": pa.binary(), "times": pa.binary(), "base": pa.int64(), "rows": pa.binary()}
_MESSAGE_SCHEMA = "owner int, n int, codes binary, times binary, base long, rows binary"


def _sent(message: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack(message["n"], message["codes"])), unpack(message["n"], message["times"]).astype(np.int64)


def _received(messages: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """An owner's sorted codes and how often each occurs."""
    codes = np.concatenate([_sent(m)[0] for m in messages])
    codes.sort()
    codes = codes[np.diff(codes, prepend=codes[0] + np.uint64(1)) != 0]
    counts = np.zeros(len(codes), np.int64)
    for m in messages:
        own, times = _sent(m)
        counts[np.searchsorted(codes, own)] += times  # a message has each code once
    return codes, counts


#: Sums over the pairs of a word class travel packed, for this many classes together.
_GROUP = 1 << 12
_TALLY = "level int, key long, part int, count long, sums binary"


def _tally(messages: pa.Table, least: float) -> pa.Table:
    """What an owner's pairs add to the model: counts of counts (level 0), sums of word classes (1) and frequent pairs (2).

    The sums of a class are the pairs that begin with it, how many different
    ones occur once, twice and more, and how many different pairs end with it.
    """
    owner = messages["owner"][0].as_py()
    codes, counts = _received(messages.select(["n", "codes", "times"]).to_pylist())
    before, word = _pair(codes)
    size = 1 << BITS
    sums = np.stack(
        [np.bincount(before, counts, size).astype(np.int64)]
        + [np.bincount(before[chosen], minlength=size) for chosen in (counts == 1, counts == 2, counts > 2)]
        + [np.bincount(word, minlength=size)]
    )
    rows = [(0, k, 0, int((counts == k).sum()), None) for k in (1, 2, 3, 4)]
    rows += [(1, k, owner, 0, pack(sums[:, k * _GROUP : (k + 1) * _GROUP].ravel())) for k in range(size // _GROUP)]
    often = np.flatnonzero(counts >= least)
    rows += [(2, code, 0, count, None) for code, count in zip(codes[often].tolist(), counts[often].tolist())]
    return _tally_table(rows)


def _tally_table(rows: list[tuple]) -> pa.Table:
    types = {"level": pa.int32(), "key": pa.int64(), "part": pa.int32(), "count": pa.int64(), "sums": pa.binary()}
    return pa.table({name: pa.array(column, t) for (name, t), column in zip(types.items(), zip(*rows))})


def _add(tallies: pa.Table) -> pa.Table:
    """One row for the sums of the same classes."""
    total = np.zeros(5 * _GROUP, np.uint64)
    for sums in tallies["sums"]:
        total += unpack(len(total), sums.as_py())
    return _tally_table([(1, tallies["key"][0].as_py(), tallies["part"][0].as_py(), 0, pack(total))])


class WordModel(NamedTuple):
    """What every task knows of the Kneser-Ney model; the counts of other pairs stay with their owners."""

    discounts: np.ndarray  # taken from pairs seen 0, 1, 2 and more times
    total: np.ndarray  # of each class: pairs that begin with it,
    left: np.ndarray  # the share of them left to unseen pairs,
    alone: np.ndarray  # and its probability after any word
    frequent: np.ndarray  # sorted codes of frequent pairs
    counts: np.ndarray

    def surprise(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Minus log-probability of each pair's second word after its first, given how often the pair occurs elsewhere."""
        before, word = _pair(codes)
        known = np.maximum(counts - self.discounts[np.minimum(counts, 3)], 0) / np.maximum(self.total[before], 1)
        return -np.log(known + self.left[before] * self.alone[word])


def _discounts(seen: list[float]) -> np.ndarray:
    """Modified Kneser-Ney discounts from the numbers of pairs seen once, twice, three and four times."""
    n = [max(x, 1e-9) for x in seen]
    share = n[0] / (n[0] + 2 * n[1])
    return np.concatenate([[0], np.clip([k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)], 0.05, [0.95, 1.9, 2.85])])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"), docs["lang"].cast("string"))


def fit_word_model(docs: DataFrame, owners: int, size: int) -> WordModel:
    """Count the word pairs of all ``docs``, which have ``size`` bytes of text; each task adds up its own first."""
    spark, least = docs.sparkSession, size / FREQUENT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        box = _Outbox(owners, with_rows=False)
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block)
                codes = _code(*_classes(W.hash_spans(block.data, w.starts, w.ends), w.rows, W.part(batch["lang"], block)))
                for sent in box.add(codes, np.zeros(len(codes), np.int64)):
                    yield pa.record_batch([pa.array(sent[k], t) for k, t in _MESSAGE.items()], list(_MESSAGE))
        yield pa.record_batch([pa.array(v, _MESSAGE[k]) for k, v in box.send().items()], list(_MESSAGE))

    sent = _texts(docs).mapInArrow(run, _MESSAGE_SCHEMA).select("owner", "n", "codes", "times")
    tallies = sent.groupBy("owner").applyInArrow(lambda messages: _tally(messages, least), _TALLY)
    tallies.write.parquet(folder := fresh_folder(spark, "word-model"))
    stored = spark.read.schema(_TALLY).parquet(folder)

    seen = {r["key"]: r["n"] for r in stored.where("level = 0").groupBy("key").agg(F.sum("count").alias("n")).collect()}
    discounts = _discounts([float(seen.get(k, 0)) for k in (1, 2, 3, 4)])
    # sums of many owners are added in two steps, so no task gets those of all
    classes = stored.where("level = 1").withColumn("part", (F.col("part") / 256).cast("int"))
    classes = classes.groupBy("key", "part").applyInArrow(_add, _TALLY).groupBy("key").applyInArrow(_add, _TALLY)
    table = np.zeros((5, 1 << BITS), np.int64)
    for r in classes.select("key", "sums").collect():  # a fixed number of rows
        table[:, r["key"] * _GROUP : (r["key"] + 1) * _GROUP] = unpack(5 * _GROUP, bytes(r["sums"])).reshape(5, -1)
    total, before = table[0], table[4]
    left = np.where(total > 0, discounts[1:] @ table[1:4] / np.maximum(total, 1), 1.0)
    # the lowest order gives a part of its own to all classes alike
    alone = np.maximum(before - discounts[1], 0) / max(before.sum(), 1)
    alone += (1 - alone.sum()) / len(alone)
    often = stored.where("level = 2").select("key", "count").toArrow().sort_by("key")
    return WordModel(discounts, total, left, alone, often["key"].to_numpy().astype(np.uint64), often["count"].to_numpy())


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _measures(block: W.Texts, w: W.Spans, hashes: np.ndarray) -> list[np.ndarray]:
    n, rows = len(block.offsets) - 1, np.arange(len(block.offsets) - 1)

    def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    chars = ((block.data & 0xC0) != 0x80) & ~W.IS_SPACE[block.data]
    out = [np.diff(w.rows), per_row(chars, block.offsets), per_row(_SYMBOLS[block.data], block.offsets)]

    lines = W.lines(block)
    filled = np.searchsorted(w.starts, lines.ends) > np.searchsorted(w.starts, lines.starts)
    row = np.repeat(rows, np.diff(lines.rows))[filled]
    keys = W.mix(W.hash_spans(block.data, lines.starts, lines.ends)[filled] + row.astype(np.uint64))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    out.append(np.bincount(row[~first], minlength=n))

    row = np.repeat(rows, np.diff(w.rows))
    repeated = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        at = np.flatnonzero(row[2:] == row[:-2])  # windows within one text
        factor = np.uint64(0x9E3779B97F4A7C15)
        keys = W.mix(W.mix(W.mix(hashes[at]) + hashes[at + 1]) * factor + hashes[at + 2] + row[at].astype(np.uint64) * factor)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for k in range(3):
            repeated[at[twice] + k] = True
    out.append(np.bincount(row[repeated], minlength=n))
    return out


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the text measures and the mean surprise of a word, ``nats`` in its place and ``word_nats`` alone.

    ``n_repeat_words`` counts the words in three-word windows that occur twice
    or more in the text; ``n_dup_lines`` the lines with a word that equal an
    earlier line.  Each occurrence of a word pair is judged by the others, so
    a text can't vouch for itself.  Null, empty and wordless texts have zeros
    and neither of the two means.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(docs["text"].cast("string")))).first()[0] or 0
    owners = 1 + size // OWNED
    shared = spark.sparkContext.broadcast(fit_word_model(docs, owners, size))
    names = [x.split()[0] for x in MEASURES.split(", ")]
    found_types = {"row": pa.int64(), "doc_id": pa.int64(), "lang": pa.string()} | dict.fromkeys(names, pa.int64())
    found_types |= {"word_nats": pa.float64(), "nats": pa.float64()}
    found_schema = f"row long, doc_id long, lang string, {MEASURES}, word_nats double, nats double"
    everything = pa.schema(list(_MESSAGE.items()) + list(found_types.items()))

    def rows_of(columns: dict) -> pa.RecordBatch:
        n = len(columns["owner"])
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in everything], schema=everything)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, box = shared.value, _Outbox(owners, with_rows=True)
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w, n = W.words(block), len(block.offsets) - 1
                hashes = W.hash_spans(block.data, w.starts, w.ends)
                found = _measures(block, w, hashes)
                before, word = _classes(hashes, w.rows, W.part(batch["lang"], block))
                row, codes = np.repeat(np.arange(n), found[0]), _code(before, word)
                place = np.searchsorted(model.frequent, codes)
                often = np.append(model.frequent, _CODES + np.uint64(1))[place] == codes
                here = model.surprise(codes[often], model.counts[place[often]] - 1)
                columns = {"owner": np.arange(n) % owners, "row": at + np.arange(n), "doc_id": W.part(batch["doc_id"], block), "lang": W.part(batch["lang"], block)}
                columns |= dict(zip(names, found))
                columns |= {"word_nats": np.bincount(row, -np.log(model.alone[word.astype(np.int64)]), n), "nats": np.bincount(row[often], here, n)}
                yield rows_of(columns)
                for sent in box.add(codes[~often], at + row[~often]):
                    yield rows_of(sent)
                at += n
        yield rows_of(box.send())

    def score(received: pa.Table) -> pa.Table:
        texts = received.filter(pc.is_valid(received["row"])).select(list(found_types))
        for name in ("places", "sums"):
            texts = texts.append_column(name, pa.nulls(len(texts), pa.binary()))
        messages = received.filter(pc.is_valid(received["n"])).select(list(_MESSAGE)).to_pylist()
        if not messages:
            return texts
        codes, counts = _received(messages)
        answers = {"row": [], "places": [], "sums": []}
        for m in messages:
            own, times = _sent(m)
            nats = shared.value.surprise(own, counts[np.searchsorted(codes, own)] - 1)
            sums = np.bincount(unpack(int(times.sum()), m["rows"]).astype(np.int64), np.repeat(nats, times))
            met = np.flatnonzero(sums)
            rows = met + m["base"]
            cuts = np.flatnonzero(np.diff(rows >> STRETCH, prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(rows)]):
                answers["row"].append(int(rows[a]))
                answers["places"].append(pack(rows[a:b] - rows[a]))
                answers["sums"].append(sums[met[a:b]].tobytes())
        types = {"row": pa.int64(), "places": pa.binary(), "sums": pa.binary()}
        answered = pa.table({name: pa.array(column, types[name]) for name, column in answers.items()})
        return pa.concat_tables([texts, answered], promote_options="default")

    def add_answers(received: pa.Table) -> pa.Table:
        """The texts of a stretch, with what all owners answered for them."""
        texts = received.filter(pc.is_null(received["sums"])).sort_by("row")
        rows, nats = texts["row"].to_numpy(), texts["nats"].to_numpy().copy()
        for answer in received.filter(pc.is_valid(received["sums"])).select(["row", "places", "sums"]).to_pylist():
            sums = np.frombuffer(answer["sums"])
            nats[np.searchsorted(rows, answer["row"] + unpack(len(sums), answer["places"]).astype(np.int64))] += sums
        return texts.select([x for x in found_types if x != "nats"]).append_column("nats", pa.array(nats))

    sent = _texts(docs).mapInArrow(run, f"{_MESSAGE_SCHEMA}, {found_schema}")
    scored = sent.groupBy("owner").applyInArrow(score, f"{found_schema}, places binary, sums binary")
    scored = scored.withColumn("stretch", F.shiftright("row", STRETCH)).groupBy("stretch").applyInArrow(add_answers, found_schema)
    means = [F.when(F.col("n_words") > 0, F.round(F.col(x) / F.col("n_words"), 6)).alias(x) for x in ("word_nats", "nats")]
    return scored.select("doc_id", "lang", *names, *means)


def judge(docs: DataFrame, spread: float = 2.5) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated windows.  The others are kept if their ``word_nats`` lie within
    ``spread`` interquartile ranges of their language's quartiles, and their
    ``nats`` not further above theirs.  Quartiles are taken over all documents
    of the language that pass the base rules.  ``nats`` have no lower limit, as
    copies of a good text lower them.  The mean of a short text varies more, so
    its range is wider.  Documents without a language are one group.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measure(docs).withColumn("base_failed", failed).write.parquet(folder := fresh_folder(spark, "measures"))
    measured = spark.read.parquet(folder).withColumn("group", F.coalesce("lang", F.lit("")))
    quartiles = [F.percentile_approx(x, q, 10000).alias(f"{x}_{name}") for x in ("word_nats", "nats") for name, q in (("low", 0.25), ("high", 0.75))]
    bands = measured.where("not base_failed").groupBy("group").agg(*quartiles)
    # most documents may share one language, so each language's band is repeated for every part of its documents
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bands = bands.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    out = measured.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(parts))).join(bands, ["group", "part"], "left")
    wider = spread * F.sqrt(1 + 50 / F.greatest(F.col("n_words"), F.lit(1)))

    def room(x: str) -> Column:
        # texts of one language differ by some hundredths; a narrower range would only measure chance
        return wider * F.greatest(F.col(f"{x}_high") - F.col(f"{x}_low"), F.lit(0.05))

    usual = F.col("word_nats").between(F.col("word_nats_low") - room("word_nats"), F.col("word_nats_high") + room("word_nats"))
    usual &= F.col("nats") <= F.col("nats_high") + room("nats")
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    return out.select("doc_id", *(x.split()[0] for x in MEASURES.split(", ")), "word_nats", "nats", "base_failed", kept.alias("kept"))


def rejected(docs: DataFrame) -> DataFrame:
    """The ids of documents that fail a rule."""
    return judge(docs).where("not kept").select("doc_id").distinct()

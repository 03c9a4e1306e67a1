"""Group near-duplicate documents with SetSketch registers.

A document's set is its distinct five-word shingles.  Each register keeps the
smallest of one random exponential value per shingle, stored as a whole power of
:data:`BASE`.  Sketches of parts merge by taking the larger registers, and two
sets have equal registers about as often as they share elements, so bands of
registers find candidates.

In each bucket the members are compared with one hub, the member that shares
most buckets with others, and not with each other.  A likelihood estimate from
all registers drops hopeless pairs.  Members that the hub drops get new hubs,
together with those that may be linked to them, until none is left.  The pairs
that remain are compared on full sets, which also gives how each member differs
from its hub.  Two members that both differ little are linked through the hub.
Any other link in the cluster is found from the differences alone, which are
short, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm import words as W
from paytrail.session import fresh_folder

BANDS, ROWS = 25, 5
BASE, SCALE = 1.0005, 20.0
_M = BANDS * ROWS
_MASKS = (W.mix(np.arange(1, _M + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_FACTORS = (W.mix(np.arange(1001, _M + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
#: Elements of differences in one block of a cluster.
BLOCK = 100_000
#: A hub drops the members whose estimated similarity with it is smaller.
ALIKE = 0.5
#: Members in one part of a bucket that hubs have left over.
PART = 2000


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set of 64-bit hashes; all zero for the empty set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_M, np.iinfo(np.uint32).max, np.uint32)
    for a in range(0, len(short), 512):
        np.minimum(least, ((short[a : a + 512, None] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    if not len(short):
        return np.zeros(_M, np.uint16)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential / SCALE) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of pairs of sets of known sizes, from which registers are larger, smaller or equal."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    tried = np.arange(0, 101) / 100 * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = chance(u - v * tried), chance(v - u * tried)
    likely = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1))
    return np.take_along_axis(tried, likely.argmax(axis=1)[:, None], 1)[:, 0]


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for block in W.blocks(texts):
        w = W.words(block)
        found, at = W.shingles(W.hash_spans(block.data, w.starts, w.ends, lower=True), w.rows, width)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(found[a:b])


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, two hashes of the whole set, and the registers of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ones, twos, found = [], [], [], []
            for own in _sets(batch["text"], width):
                sizes.append(len(own))
                ones.append(W.mix(own).sum(dtype=np.uint64))
                twos.append(np.bitwise_xor.reduce(W.mix(own + np.uint64(7)), initial=np.uint64(0)))
                found.append(registers(own).tobytes())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (ones, twos))]
            yield pa.record_batch([*columns, pa.array(found, pa.binary())], ["doc_id", "n_shingles", "set_1", "set_2", "registers"])

    return W.texts_of(docs).mapInArrow(run, "doc_id long, n_shingles long, set_1 long, set_2 long, registers binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), _M)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _matrix(batch["registers"]).astype(np.uint64)
        for k in range(BANDS):
            key = np.full(len(found), k + 1, np.uint64)
            for r in range(ROWS):
                key = W.mix(key * np.uint64(0x9E3779B97F4A7C15) + found[:, k * ROWS + r])
            yield pa.record_batch([pa.array(key.view(np.int64)), batch["doc_id"]], ["bucket", "doc_id"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there."""
    df.write.parquet(folder := fresh_folder(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _hub_pairs(sketches: DataFrame, percent: int) -> DataFrame:
    """``hub`` and ``doc_id``: the members of each bucket with hubs whose sketches are alike.

    Any two members that may be linked have a hub in common, or one is the
    other's hub.
    """
    buckets = sketches.select("doc_id", "registers").mapInArrow(_bands, "bucket long, doc_id long")
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = _stored(buckets.join(sizes, "bucket"), "buckets")
    known = members.groupBy("doc_id").agg(F.sum("n").alias("known"))
    hubs = members.join(known, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("known", -F.col("doc_id"))).alias("hub"))
    met = _stored(members.join(hubs, "bucket").where("hub != doc_id").select("bucket", "hub", "doc_id"), "met")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch[k].to_numpy().astype(float) for k in ("n_shingles", "hub_shingles")]
            alike = np.concatenate([[], *(estimate(*(_matrix(batch[k].slice(a, 2000)) for k in ("registers", "hub_registers")), *(s[a : a + 2000] for s in sizes)) for a in range(0, batch.num_rows, 2000))])
            yield pa.record_batch([batch["hub"], batch["doc_id"], pa.array(alike)], ["hub", "doc_id", "alike"])

    own = sketches.select("doc_id", "n_shingles", "registers")
    of_hub = own.toDF("hub", "hub_shingles", "hub_registers")
    pairs = met.select("hub", "doc_id").distinct().join(own, "doc_id").join(of_hub, "hub")
    rated = _stored(pairs.mapInArrow(run, "hub long, doc_id long, alike double"), "rated")
    left = met.join(rated.where(F.col("alike") < _safe(percent)), ["hub", "doc_id"]).select("bucket", "doc_id", (F.col("alike") < ALIKE).alias("dropped"))
    return rated.where(F.col("alike") >= ALIKE).select("hub", "doc_id").union(_further_pairs(left, own, percent)).distinct()


def _safe(percent: int) -> float:
    """From this estimate with a hub on, no document has a link to one that the hub drops.

    The similarities of two linked documents with a third differ by what the
    two lack to being equal at most; the rest is room for the estimates' error.
    """
    return ALIKE + (100 - percent) / 100 + 0.15


def _further_pairs(left: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """Pairs with new hubs for the members ``left`` in each bucket, until every one was a hub or is like one.

    Members that a hub has kept but that may be linked to ``dropped`` ones
    take part and are no hubs.  A bucket with many left is dealt into parts,
    and each two parts are taken together.
    """
    sizes = left.groupBy("bucket").agg(F.count("*").alias("n"), F.bool_or("dropped").alias("open")).where("open and n > 1")
    dealt = left.join(sizes.select("bucket", F.ceil(F.col("n") / PART).alias("parts")), "bucket")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.where("parts = 1 or part != other").withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    row = F.struct("doc_id", "n_shingles", "registers", "dropped")
    groups = dealt.join(own, "doc_id").groupBy("bucket", "low", "high").agg(F.collect_list(row).alias("members")).select("members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = batch["members"].slice(k, 1).flatten()
                ids, sizes, dropped = (rows.field(x).to_numpy(zero_copy_only=False) for x in ("doc_id", "n_shingles", "dropped"))
                order = np.argsort(ids)  # buckets with the same members then have the same hubs
                pairs = _new_hubs(ids[order], sizes[order].astype(float), _matrix(rows.field("registers"))[order], dropped[order], _safe(percent))
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["hub", "doc_id"])

    return groups.mapInArrow(run, "hub long, doc_id long")


def _new_hubs(ids: np.ndarray, sizes: np.ndarray, found: np.ndarray, dropped: np.ndarray, safe: float) -> np.ndarray:
    """Hubs and the members like them; each hub is the first member that all earlier ones drop."""
    pairs = [np.empty((0, 2), np.int64)]
    while len(ids) > 1 and dropped.any():
        hub = int(dropped.argmax())
        # registers are equal about as often as elements are shared, so few equal ones need no estimate
        near = np.flatnonzero((found == found[hub]).sum(axis=1) >= 0.25 * _M)
        alike = np.zeros(len(ids))
        alike[near] = estimate(found[near], found[hub], sizes[near], sizes[hub])
        alike[hub] = 1
        kept = alike >= ALIKE
        members = ids[kept & (ids != ids[hub])]
        pairs.append(np.column_stack([np.full(len(members), ids[hub]), members]))
        stay = alike < safe
        ids, sizes, found, dropped = ids[stay], sizes[stay], found[stay], (dropped & ~kept)[stay]
    return np.concatenate(pairs)


MEMBERS = "hub long, doc_id long, n long, linked boolean, hub_n long, differs array<long>"


def _compare(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each pair on its full sets: whether it is linked, and the shingles that only one of the two has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hubs: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = batch["hub"].to_numpy()
            new, first = np.unique(ids, return_index=True)
            hubs = {k: hubs[k] for k in new.tolist() if k in hubs}
            first = first[[k not in hubs for k in new.tolist()]]
            hubs |= zip(ids[first].tolist(), _sets(batch["hub_text"].take(pa.array(first)), width))
            sizes, linked, hub_sizes, differs = [], [], [], []
            for k, own in zip(ids.tolist(), _sets(batch["text"], width)):
                apart = np.setxor1d(own, hubs[k], assume_unique=True)
                sizes.append(len(own))
                hub_sizes.append(len(hubs[k]))
                linked.append(_linked(len(own), len(hubs[k]), len(apart), percent))
                differs.append(apart.view(np.int64))
            at = np.concatenate([[0], np.cumsum([len(x) for x in differs])])
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *differs])))
            yield pa.record_batch([batch["hub"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(linked, pa.bool_()), pa.array(hub_sizes, pa.int64()), lists], ["hub", "doc_id", "n", "linked", "hub_n", "differs"])

    texts = W.texts_of(docs)
    both = pairs.join(texts, "doc_id").join(texts.toDF("hub", "hub_text"), "hub")
    return both.select("hub", "doc_id", "text", "hub_text").mapInArrow(run, MEMBERS)


def _linked(a, b, apart, percent: int):
    """Whether sets of sizes ``a`` and ``b`` that differ in ``apart`` elements reach ``percent`` of similarity."""
    return 100 * (a + b - apart) >= percent * (a + b + apart)


def _other_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between members of a cluster of which one or both aren't linked to the hub.

    If two sets differ from the hub in quite different shingles, they differ
    from each other by the sum of both, more than the one that isn't linked
    differs from the hub.  So a link needs shared differences, and the number of
    them gives the exact similarity.
    """
    sizes = members.groupBy("hub").agg(F.sum(F.size("differs")).alias("total"), F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("apart"))
    sizes = sizes.where("apart > 0 and n > 1").select("hub", F.ceil(F.col("total") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.greatest("blocks", F.lit(1))))
    row = F.collect_list(F.struct("doc_id", "n", "differs"))
    every = dealt.groupBy("hub", "block").agg(row.alias("others"))
    apart = dealt.where(~F.col("linked")).groupBy("hub", "block").agg(row.alias("own")).drop("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sides = []
                for name in ("own", "others"):
                    rows = batch[name].slice(k, 1).flatten()
                    lists = rows.field("differs")
                    sides.append((rows.field("doc_id").to_numpy(), rows.field("n").to_numpy(), np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()))
                (ids, n, many, values), (other_ids, other_n, other_many, other_values) = sides
                order = np.argsort(values, kind="stable")
                values, owner = values[order], np.repeat(np.arange(len(ids)), many)[order]
                ends = np.concatenate([[0], np.cumsum(other_many)])
                found = [np.empty((0, 2), np.int64)]
                for a in range(0, len(other_ids), 64):
                    b = min(a + 64, len(other_ids))
                    looked = other_values[ends[a] : ends[b]]
                    low, high = np.searchsorted(values, looked), np.searchsorted(values, looked, "right")
                    times = high - low
                    at = np.arange(times.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times)
                    mine = np.repeat(np.repeat(np.arange(b - a), other_many[a:b]), times)
                    same = np.bincount(mine * len(ids) + owner[at], minlength=(b - a) * len(ids)).reshape(b - a, len(ids))
                    gap = other_many[a:b, None] + many - 2 * same
                    i, j = np.nonzero(_linked(other_n[a:b, None], n, gap, percent) & (other_ids[a:b, None] != ids))
                    found.append(np.column_stack([other_ids[a + i], ids[j]]))
                pairs = _forest(np.concatenate(found))
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return apart.join(every.drop("block"), "hub").mapInArrow(run, "a long, b long")


def _forest(pairs: np.ndarray) -> np.ndarray:
    """As few of the pairs as connect the same documents."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for k, (a, b) in enumerate(pairs.tolist()):
        if (a := top(a)) != (b := top(b)):
            parent[a] = b
            kept.append(k)
    return pairs[kept]


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable over ``a``-``b`` links.

    Each round, every node moves to the neighbour with the smallest hash, and
    links join what their ends have moved to.  Hashed order keeps long chains
    from taking as many rounds as they have links.
    """
    links = _stored(links.where("a != b").distinct(), "links")
    labels = _stored(links.select(F.col("a").alias("doc_id")).union(links.select("b")).distinct().withColumn("label", F.col("doc_id")), "labels")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to"))).alias("near")
        here = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("to"))
        moved = _stored(both.groupBy("a").agg(near).select(F.col("a").alias("node"), F.least("near", here)["to"].alias("to")), "moved")
        links = links.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b").where("to_a != to_b")
        links = _stored(links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        labels = labels.join(moved, labels["label"] == moved["node"], "left").select("doc_id", F.coalesce("to", "label").alias("label"))
        labels = _stored(labels, "labels")
    return labels.join(labels.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").select("doc_id", "component_id")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest id that
    links reach and ``kept`` marks that document.  Words match with A-Z in
    either case.  A text with fewer than ``width`` words has one shingle, all of
    them; one without words has none and stands alone.  Ids are expected to be
    unique; of rows that repeat an id each is returned.  Rows without an id are
    returned as kept, linked with nothing and without a ``component_id``.
    """
    unnamed = _sketches(docs.where("doc_id is null"), width).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    sketches = _stored(_sketches(docs.where("doc_id is not null"), width), "sketches")
    # equal sets count once from here on
    same = ["n_shingles", "set_1", "set_2"]
    firsts = _stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "firsts")
    chosen = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = _stored(_compare(_stored(_hub_pairs(chosen, percent), "pairs"), docs, width, percent), "members")
    links = members.where("linked").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).union(_other_links(members, percent))
    found = components(links).withColumnRenamed("doc_id", "first")
    classes = firsts.join(found, "first", "left").select(*same, F.coalesce("component_id", "first").alias("component_id"))
    out = sketches.select("doc_id", *same).join(classes, same, "left")
    component = F.coalesce("component_id", "doc_id")
    out = out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    return out.unionByName(unnamed)


def without_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id; rows with a null id stay."""
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")

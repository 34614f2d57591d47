"""Find near copies of documents by signatures of their weighted word shingles (BagMinHash)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from platewise.llm.components import components
from platewise.llm.rows import documents
from platewise.llm.scratch import stored

WORDS = 5
SIMILARITY = 0.8
#: A pair of that similarity shares no band with a probability below one in 100,000.
BANDS, ROWS = 30, 5
SIZE = BANDS * ROWS
#: A pair of that similarity has fewer equal registers with a probability below 0.001.
LEAST_EQUAL = 0.69
#: Characters of text that one task compares with as many others; each text counts for 3,000 more.
BLOCK = 30_000_000


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        made = self[word] = xxh3_64_intdigest(word)
        return made


_hashes = _Hashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed runs of five words of a text and how often it has each. A shorter text is
    one run."""
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = min(WORDS, len(h))
    runs = np.full(max(0, len(h) - n + 1), n, np.uint64)
    for i in range(n):
        runs = mix(runs + h[i : len(h) - n + 1 + i])
    return np.unique(runs, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(a[0], b[0], True, return_indices=True)
    both = int(np.minimum(a[1][i], b[1][j]).sum())
    return both / max(1, int(a[1].sum() + b[1].sum()) - both)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash signatures: two texts agree in a register with the probability that equals
    their weighted similarity.

    The weights are cut at 1, 2, 4, 8 and so on. For each shingle and interval a Poisson process
    gives points in time, each with a register and a level within the interval; a text sees
    the points below its own weight, and a register keeps the first. A process stops once it
    is later than all registers of its text, so most give one point only.
    """
    registers = np.full(len(texts) * SIZE, np.inf)
    parts = []
    for t, (runs, counts) in enumerate(texts):
        low, width = 0, 1
        while (there := counts > low).any():
            parts.append((runs[there] + np.uint64(low), counts[there], np.full(there.sum(), t), low, width))
            low, width = low + width, low + width
    if not parts:
        return np.zeros((len(texts), SIZE), np.uint16)
    seed, weight, text = (np.concatenate([p[i] for p in parts]) for i in range(3))
    low, width = (np.concatenate([np.full(len(p[0]), p[i]) for p in parts]) for i in (3, 4))
    seed, time = mix(seed), np.zeros(len(seed))
    while len(seed):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / width
        place = mix(seed ^ np.uint64(0xD1B54A32D192ED03))
        seen = low + (place >> np.uint64(40)).astype(np.int64) % width < weight
        at = text * SIZE + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(SIZE)).astype(np.int64)
        np.minimum.at(registers, at[seen], time[seen])
        going = time < registers.reshape(-1, SIZE).max(1)[text]
        seed, time, text, weight, low, width = (x[going] for x in (seed, time, text, weight, low, width))
    return (mix(registers.view(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16).reshape(-1, SIZE)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _sign(df: DataFrame, key: str, text: str) -> DataFrame:
    """For every row its key, a hash and the length of its text, its node (equal for equal words) and signature."""
    rows = df.select(F.col(key).alias("doc"), F.xxhash64(text).alias("hash"), F.length(text).alias("length"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                words = [_words(t.as_py()) for t in batch.column(3)]
                nodes = [xxh3_128_digest(" ".join(w)) if w else None for w in words]
                signed = signatures([shingles(w) for w in words])
                made = [pa.array(nodes, pa.binary()), pa.array([s.tobytes() for s in signed], pa.binary())]
                yield pa.RecordBatch.from_arrays(batch.columns[:3] + made, names=["doc", "hash", "length", "node", "signature"])

    kind = dict(rows.dtypes)["doc"]
    return rows.mapInArrow(run, f"doc {kind}, hash long, length int, node binary, signature binary")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar enough, by their whole multisets."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lru_cache(maxsize=64)(lambda t: shingles(_words(t)))
        for batch in batches:
            x, y = batch.column(2), batch.column(3)
            close = [similarity(own(x[i].as_py()), own(y[i].as_py())) >= SIMILARITY for i in range(len(x))]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(close, pa.bool_()))

    joined = pairs.join(right, "b").join(left, "a").select("a", "b", "right", "left")
    return joined.mapInArrow(run, "a binary, b binary")


def _deal(members: DataFrame) -> DataFrame:
    """The members of every bucket that holds several components, dealt to tasks.

    Only members outside a bucket's largest component have to be compared: each visits all
    blocks that the bucket's members are dealt into. Many visitors are dealt into blocks too,
    and the members copied for each.
    """
    tops = members.groupBy("bucket", "top").agg(F.sum("weight").alias("w"))
    sizes = tops.groupBy("bucket").agg(
        F.sum("w").alias("all"), F.max(F.struct("w", "top")).alias("largest"), F.count("*").alias("tops")
    )
    sizes = sizes.where("tops > 1").select(
        "bucket", F.col("largest.top").alias("largest"), F.ceil(F.col("all") / BLOCK).alias("blocks"),
        F.ceil((F.col("all") - F.col("largest.w")) / BLOCK).alias("visits"),
    )
    own, visit = (F.pmod(F.xxhash64("node"), n) for n in ("blocks", "visits"))
    stays = F.transform(F.sequence(F.lit(0).cast("long"), F.col("visits") - 1), lambda v: F.struct(
        F.xxhash64("bucket", own, v).alias("task"), F.lit(False).alias("visitor")))
    calls = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(
        F.xxhash64("bucket", b, visit).alias("task"), F.lit(True).alias("visitor")))
    places = F.when(F.col("top") == F.col("largest"), stays).otherwise(F.concat(stays, calls))
    outside = (F.col("top") != F.col("largest")).alias("outside")
    return members.join(sizes, "bucket").select(F.inline(places), "node", "top", "signature", "band", outside)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The columns of each task's rows."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    for _, group in groupby(rows, key=lambda r: r[0]):
        yield [*zip(*group)]


def _likely(columns: list[tuple]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each visitor of a task the members, likeliest first, that may be similar to it,
    and the component of every row, which the caller may join in between.

    A pair is looked at in the first band that it shares, and two visitors meet once.
    """
    _, visitor, nodes, tops, signed, bands, outside = columns[:7]
    x = np.frombuffer(b"".join(signed), np.uint16).reshape(-1, SIZE)
    _, top = np.unique(np.array(tops, object), return_inverse=True)
    _, place = np.unique(np.array(nodes, object), return_inverse=True)
    visitor, outside = np.array(visitor), np.array(outside)
    stays = np.flatnonzero(~visitor)
    there = x[stays]
    for i in np.flatnonzero(visitor).tolist():
        equal = (there == x[i]).mean(1)
        near = np.flatnonzero((equal >= LEAST_EQUAL) & (top[stays] != top[i]) & (~outside[stays] | (place[stays] > place[i])))
        shared = (there[near] == x[i]).reshape(-1, BANDS, ROWS).all(2)
        near = near[shared.argmax(1) == bands[i]]
        yield i, stays[near[np.argsort(-equal[near], kind="stable")]], top


def _across(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between different components of the same bucket.

    Every pair whose signatures allow it is compared by its whole multisets, unless links
    found before in the same task connect it already. Texts are fetched only for members of
    such pairs, once for each task, so the rows do not grow with the number of pairs.
    """
    dealt = _deal(members)
    kind = "task long, visitor boolean, node binary, top binary, signature binary, band int, outside boolean"

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _groups(batches):
            wanted = np.zeros(len(columns[0]), bool)
            for i, near, _ in _likely(columns):
                wanted[near] = True
                wanted[i] |= len(near) > 0
            if wanted.any():
                kinds = [pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.bool_()]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
                names = ["task", "visitor", "node", "top", "signature", "band", "outside"]
                yield pa.RecordBatch.from_arrays(arrays, names=names).filter(pa.array(wanted))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _groups(batches):
            nodes, found = columns[2], []
            own = lru_cache(maxsize=None)(lambda i: shingles(_words(columns[7][i])))
            for i, near, top in _likely(columns):
                for j in near.tolist():
                    if top[i] != top[j] and similarity(own(i), own(j)) >= SIMILARITY:
                        found.append((nodes[i], nodes[j]))
                        top[top == top[j]] = top[i]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], names=["a", "b"])

    likely = stored(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(candidates, kind), "likely")
    whole = likely.join(texts, "node").select(*likely.columns, "text")
    return whole.repartition("task").sortWithinPartitions("task").mapInArrow(links, "a binary, b binary")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near copies that every document belongs to.

    Documents are linked if their multisets of five-word runs (in lower case, split at white
    space) have a weighted Jaccard similarity of 0.8 or more; a class is all that links
    connect. Gives ``key``, class_id (the smallest key of the class), class_size (rows) and first
    (true for one row key and text of each class; exact repeats of that row share it).
    Texts without words, null ones included, are alone. Columns besides ``key`` and ``text``
    are left out.

    Equal texts count once. In each band's bucket all texts are first compared with one of
    them, which joins most of a large group at a cost of one pair a member. Texts that are
    still apart are then compared with all others in their bucket that their signatures
    allow, until links connect them or no pair is left.
    """
    signed = stored(_sign(df, key, text), "signatures")
    nodes = stored(
        signed.where("node is not null").groupBy("node").agg(
            F.min(F.struct("doc", "hash")).alias("row"), F.min("signature").alias("signature"), F.count("*").alias("n"),
            F.max("length").alias("length"),
        ),
        "texts",
    )
    step = 2 * ROWS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * step + 1, F.lit(step)))
    )
    buckets = nodes.select("node", "row", F.posexplode(bands).alias("band", "bucket"))
    heads = buckets.groupBy("bucket").agg(F.min_by("node", "row").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.drop("row").join(heads.drop("n"), "bucket"), "buckets")
    pairs = shared.where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()

    needed = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "row.*")
    whole = df.select(F.col(key).alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    same = needed.doc.eqNullSafe(whole.doc) & (needed.hash == whole.hash)
    texts = stored(needed.join(whole, same).select("node", "text").dropDuplicates(["node"]), "candidates")

    links = stored(_verify(pairs, texts), "verified")
    tops = components(links)
    signed_nodes = nodes.select("node", "signature", (F.col("length") + 3000).alias("weight"))
    members = shared.join(tops, "node", "left").withColumn("top", F.coalesce("top", "node")).join(signed_nodes, "node")
    more = stored(_across(members, texts), "verified")
    if not more.isEmpty():
        tops = components(tops.select(F.col("node").alias("a"), F.col("top").alias("b")).unionByName(more))

    placed = nodes.select("node", "row", "n").join(tops, "node", "left").withColumn("top", F.coalesce("top", "node"))
    classes = placed.groupBy("top").agg(F.min("row").alias("first"), F.sum("n").alias("class_size"))
    classes = placed.select("node", "top").join(classes, "top").drop("top")
    return signed.join(classes, "node", "left").select(
        F.col("doc").alias(key),
        F.when(F.col("first").isNull(), F.col("doc")).otherwise(F.col("first.doc")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("first").isNull() | (F.struct("doc", "hash").eqNullSafe(F.col("first")))).alias("first"),
        "hash",
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates(documents(spark, folder)).drop("hash")

"""Remove passages that earlier documents, or earlier parts of a document, already have.

Every window of ``size`` bytes is known by its anchor, the stretch of ``ANCHOR`` bytes in it
with the least hash; equal windows have equal anchors. Runs of windows with one anchor are
dealt out by its hash. Runs that are equal as a whole are settled there by their hashes; where
runs with one anchor differ, their bytes are fetched and the Burrows-Wheeler transforms of
the shards are merged to find what they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from platewise.llm.bwt import repeated_windows
from platewise.llm.near_duplicates import mix
from platewise.llm.rows import documents
from platewise.llm.scratch import stored

ANCHOR = 32
#: A run of windows in a document is kept as start * RUN + number of windows.
RUN = 1 << 12
#: Bytes whose transforms are merged at once, so that the work stays in the processor's cache;
#: larger batches hold a single anchor.
BATCH = 250_000
#: Most bytes of differing runs with one anchor that go to one task as they are.
HEAVY = 16_000_000
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 to the 64."""
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    return made[0], made[1]


def _stretches(text: bytes) -> np.ndarray:
    """The hashes of all stretches of ``ANCHOR`` bytes."""
    n = len(text)
    power, inverse = _powers(1 << max(16, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
    return mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])


def anchored_runs(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of neighbouring windows with one anchor: its hash, the first window's start,
    the number of windows, and whether the run has its anchor twice. Only then can it have
    equal windows within itself."""
    n = len(text)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    least = hashes = _stretches(text)
    reach, wanted = 1, size - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    new = np.concatenate([[True], least[1:] != least[:-1]])
    starts = np.flatnonzero(new)
    # A periodic text may keep its anchor for long; such runs are cut.
    counts = np.diff(np.append(starts, len(least)))
    if counts.max() > RUN // 8:
        extra = [np.arange(s, s + c, RUN // 8) for s, c in zip(starts, counts)]
        starts = np.concatenate(extra)
        counts = np.diff(np.append(starts, len(least)))
    anchors = least[starts]

    # Windows that a low hash lies in belong to few runs; look for it among their anchors.
    low = np.flatnonzero(hashes <= anchors.max())
    run = np.searchsorted(starts, np.maximum(low - wanted + 1, 0), "right") - 1
    last = np.searchsorted(starts, np.minimum(low, len(least) - 1), "right") - 1
    times = np.zeros(len(starts), np.int64)
    while len(low):
        times += np.bincount(run[anchors[run] == hashes[low]], minlength=len(starts))
        more = run < last
        low, run, last = low[more], run[more] + 1, last[more]
    return anchors, starts, counts, times > 1


_RUN = np.dtype([("anchor", "u8"), ("bytes", "u8"), ("doc", "i8"), ("hash", "i8"), ("run", "i8"), ("later", "?"), ("twice", "?")])


def _pack(runs: np.ndarray) -> bytes:
    """Column by column, ids as differences, so that shuffle files compress well."""
    doc = np.diff(runs["doc"], prepend=np.int64(0))
    same = np.diff(runs["hash"], prepend=np.int64(0))
    parts = [runs["anchor"], runs["bytes"], doc, same, runs["run"], runs["later"], runs["twice"]]
    return b"".join(np.ascontiguousarray(p).view(np.uint8).reshape(len(runs), -1).T.tobytes() for p in parts)


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // _RUN.itemsize
    runs, at = np.empty(n, _RUN), 0
    for name in _RUN.names:
        kind = _RUN[name]
        part = np.frombuffer(data, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n)
        column = np.ascontiguousarray(part.T).view(kind).ravel()
        runs[name] = np.cumsum(column) if name in ("doc", "hash") else column
        at += n * kind.itemsize
    return runs


def _later(runs: np.ndarray) -> np.ndarray:
    """Sort runs by anchor, content and place, and mark those whose content came earlier."""
    runs = runs[np.lexsort((runs["run"], runs["hash"], runs["doc"], runs["bytes"], runs["anchor"]))]
    same = np.ones(max(0, len(runs) - 1), bool)
    for name in ("anchor", "bytes", "doc", "hash", "run"):
        same &= runs[name][1:] == runs[name][:-1]
    runs = runs[np.append(True, ~same)[: len(runs)] | runs["later"]]  # repeated rows count once
    equal = (runs["anchor"][1:] == runs["anchor"][:-1]) & (runs["bytes"][1:] == runs["bytes"][:-1])
    runs["later"][1:] |= equal
    return runs


def _deal_runs(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """Each document's runs, packed by the part that compares their anchor. A run that an
    earlier document of the same batch has as a whole needs no comparison: it may go to any
    part, so a passage that very many documents share makes no large part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, seen = [], set()
            for doc, same, text in zip(*(c for c in batch.columns)):
                doc, same = doc.as_py(), same.as_py()
                if (doc, same) in seen:
                    continue  # a repeated row
                seen.add((doc, same))
                text = text.as_py().encode()
                anchor, start, count, twice = anchored_runs(text, size)
                if not len(start):
                    continue
                runs = np.zeros(len(start), _RUN)
                runs["anchor"], runs["doc"], runs["hash"], runs["run"] = anchor, doc, same, start * RUN + count
                runs["twice"] = twice
                view = memoryview(text)
                ends = (start + count + size - 1).tolist()
                runs["bytes"] = [xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), ends)]
                found.append(runs)
            if not found:
                continue
            runs = _later(np.concatenate(found))
            to = np.where(runs["later"], mix(runs["doc"].view(np.uint64)), mix(runs["anchor"])) % np.uint64(parts)
            order = np.lexsort((runs["run"], runs["hash"], runs["doc"], to))
            runs, to = runs[order], to[order]
            cuts = [*np.flatnonzero(np.diff(to, prepend=np.uint64(parts))).tolist(), len(runs)]
            blobs = [_pack(runs[a:b]) for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array(to[cuts[:-1]].astype(np.int32)), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "runs"])

    return docs.mapInArrow(run, "part int, runs binary")


def _compare_runs(dealt: DataFrame, parts: int) -> DataFrame:
    """The runs that have an equal one before them (``anchor`` null), and those whose anchor
    also stands elsewhere, which have to be compared by their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_unpack(x.as_py()) for b in batches for x in b.column(1)]
        if not found:
            return
        runs = np.concatenate(found)
        del found
        runs = _later(runs)
        known, rest = runs[runs["later"]], runs[~runs["later"]]
        same = rest["anchor"][1:] == rest["anchor"][:-1]
        rest = rest[np.append(same, False) | np.append(False, same) | rest["twice"]] if len(rest) else rest
        for part, open_ in ((known, False), (rest, True)):
            for i in range(0, len(part), 50_000):
                p = part[i : i + 50_000]
                anchor = pa.array(p["anchor"].view(np.int64), mask=np.full(len(p), not open_))
                columns = [pa.array(np.ascontiguousarray(p[n])) for n in ("doc", "hash", "run")]
                yield pa.RecordBatch.from_arrays([*columns, anchor], names=["doc", "hash", "run", "anchor"])

    return dealt.repartition(parts, "part").mapInArrow(run, "doc long, hash long, run long, anchor long")


def _fetch(docs: DataFrame, open_runs: DataFrame, size: int) -> DataFrame:
    """The bytes of runs."""
    wanted = open_runs.groupBy("doc", "hash").agg(F.collect_list(F.struct("run", "anchor")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, same, text, runs in zip(*(c for c in batch.columns)):
                text = text.as_py().encode()
                for r in runs.as_py():
                    start, count = divmod(r["run"], RUN)
                    rows.append((r["anchor"], doc.as_py(), same.as_py(), r["run"], text[start : start + count + size - 1]))
            columns = [*zip(*rows)] or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "doc", "hash", "run", "bytes"])

    joined = docs.join(wanted, ["doc", "hash"]).select("doc", "hash", "text", "runs")
    return joined.mapInArrow(run, "anchor long, doc long, hash long, run long, bytes binary")


def _halves(data: bytes, size: int, at: int, width: int) -> list[tuple[int, int, int, int]]:
    """Split windows that all hold the ``width`` bytes from ``at`` by where these stand in them,
    so that each half has more bytes in common: its first window, their number, and the
    place and length of what they all hold. Equal windows fall into the same half."""
    free, last = size - width, len(data) - size
    half = (free + 1) // 2
    cut = min(max(at - half + 1, 0), last + 1)
    made = [(0, cut, at - half, width + half), (cut, last + 1 - cut, at, size - half + 1)]
    return [h for h in made if h[1]]


def _split(runs: DataFrame, size: int) -> DataFrame:
    """Halve runs and give each half an anchor of its own. Halves that an earlier document
    of the same batch has as a whole are known to be repeats (``anchor`` null)."""

    def pieces(anchor: int, data: bytes, at: int | None, width: int) -> Iterator[tuple[int, int, int, int]]:
        if at is not None:
            yield 0, len(data) - size + 1, at, width
            return
        places = np.flatnonzero(_stretches(data) == np.uint64(anchor % 2**64)).tolist()
        for before, p in zip([-1, *places], places):  # windows belong to the first anchor in them
            first, last = max(before + 1, p + ANCHOR - size), min(p, len(data) - size)
            if first <= last:
                yield first, last - first + 1, p - first, ANCHOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for anchor, doc, same, run_, data, at, width in zip(*(c.to_pylist() for c in batch.columns)):
                for a, n, p, w in pieces(anchor, data, at, width):
                    part = data[a : a + n + size - 1]
                    for first, count, p2, w2 in _halves(part, size, p, w):
                        own = part[first : first + count + size - 1]
                        key = xxh3_64_intdigest(part[p2 : p2 + w2], (anchor + (p2 < p)) % 2**64)
                        place = (run_ // RUN + a + first) * RUN + count
                        found.add((doc, same, place, key - 2**63, own, p2 - first, w2))
            rows, seen = [], set()
            for doc, same, place, key, own, at, width in sorted(found):
                rows.append((None if own in seen else key, doc, same, place, b"" if own in seen else own, at, width))
                seen.add(own)
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int32()]
            arrays = [pa.array(c, k) for c, k in zip([*zip(*rows)] or [()] * 7, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "doc", "hash", "run", "bytes", "at", "width"])

    return runs.mapInArrow(run, "anchor long, doc long, hash long, run long, bytes binary, at int, width int")


def _spread(docs: DataFrame, open_runs: DataFrame, size: int) -> tuple[DataFrame, DataFrame | None]:
    """The bytes of runs to compare, and the runs found to be repeats on the way.

    Very many differing runs may share an anchor, as at the edges of a common passage. They
    are halved until no anchor has too many or all windows with it are equal.
    """

    def heavy(runs: DataFrame) -> DataFrame:
        total = runs.groupBy("anchor").agg(F.sum(F.col("run") % RUN + size - 1).alias("n"))
        return stored(total.where(F.col("n") > HEAVY).select("anchor"), "heavy")

    anchors, known = heavy(open_runs), None
    if anchors.isEmpty():
        return _fetch(docs, open_runs, size), known
    fetched = _fetch(docs, open_runs.join(F.broadcast(anchors), "anchor", "left_anti"), size)
    hot = _fetch(docs, open_runs.join(F.broadcast(anchors), "anchor", "left_semi"), size)
    hot = hot.withColumns({"at": F.lit(None).cast("int"), "width": F.lit(0)})
    while not anchors.isEmpty():
        halves = stored(_split(hot, size), "halves")
        repeated = halves.where("anchor is null").select("doc", "hash", "run")
        known = known.unionByName(repeated) if known else repeated
        halves = halves.where("anchor is not null")
        anchors = heavy(halves.where(F.col("width") < size))
        fetched = fetched.unionByName(halves.join(F.broadcast(anchors), "anchor", "left_anti").select(fetched.columns))
        hot = halves.join(F.broadcast(anchors), "anchor", "left_semi").select(halves.columns)
    return fetched, known


def _merge(fetched: DataFrame, size: int, parts: int) -> DataFrame:
    """The parts of runs whose windows occur earlier."""

    def settle(rows: list[tuple]) -> Iterator[tuple]:
        rows = sorted(set(rows), key=lambda r: r[1:4])
        first: dict[bytes, tuple] = {}
        for r in rows:
            first.setdefault(r[4], r[1:4])
        found = dict(zip(first, repeated_windows([*first], size)))
        for _, doc, same, run_, data in rows:
            again = found[data] | (first[data] != (doc, same, run_))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], again, [0]])))
            for a, b in edges.reshape(-1, 2).tolist():
                yield doc, same, (run_ // RUN + a) * RUN + b - a

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        weight, result = 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if weight > BATCH and row[0] != held[-1][0]:
                    result += settle(held)
                    held, weight = [], 0
                held.append(row)
                weight += len(row[4])
        if held:
            result += settle(held)
        for i in range(0, len(result), 50_000):
            columns = [pa.array(c, pa.int64()) for c in zip(*result[i : i + 50_000])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "hash", "run"])

    return fetched.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc long, hash long, run long")


def remove_repeats(
    df: DataFrame, size: int = 100, as_text: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text without the bytes that repeat an earlier passage of ``size`` bytes or more.

    A byte goes if a string of ``size`` bytes that covers it also starts earlier: in a document
    with a smaller key, or before in the same one. Strings are judged in the texts as given.
    Adds ``kept`` (the remaining UTF-8 bytes, or ``as_text`` the characters that remain whole)
    and ``spans`` (start and end of each removed run of
    bytes) to all columns of ``df``; columns with these names are replaced. The key is a whole
    number; null keys come last. Of documents with equal keys the one with the smaller text
    hash is earlier, and fully equal rows are judged alike. A null text counts as empty.
    """
    parts = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Names that no column of the table is likely to have
    place = {"_doc": F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)), "_hash": F.xxhash64(text)}
    docs = df.select(
        place["_doc"].alias("doc"), place["_hash"].alias("hash"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    runs = stored(_compare_runs(_deal_runs(docs, size, 4 * parts), parts), "runs")
    fetched, known = _spread(docs, runs.where("anchor is not null"), size)
    merged = _merge(fetched, size, parts)
    if known:
        merged = merged.unionByName(known)
    gone = (
        runs.where("anchor is null").select("doc", "hash", "run").unionByName(merged)
        .groupBy(F.col("doc").alias("_doc"), F.col("hash").alias("_hash"))
        .agg(F.collect_list("run").alias("_runs"))
    )
    rows = df.drop("kept", "spans").withColumns(place).join(gone, ["_doc", "_hash"], "left").drop("_doc", "_hash")
    at = rows.columns.index(text)
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    added = [StructField("kept", StringType() if as_text else BinaryType()), StructField("spans", ArrayType(span))]
    schema = StructType(rows.schema.fields[:-1] + added)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for x, found in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                whole = (x.as_py() or "").encode()
                removed = join_runs(found.as_py() or [], size)
                edges = [0, *(e for s in removed for e in s), len(whole)]
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])) if removed else whole)
                spans.append([{"start": a, "end": b} for a, b in removed])
            if as_text:
                kept = [k.decode(errors="ignore") for k in kept]
            made = [pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + made, names=schema.names)

    return rows.mapInArrow(cut, schema)


def join_runs(runs: list[int], size: int) -> list[tuple[int, int]]:
    """The stretches of bytes that runs of windows cover together, as start and end."""
    joined: list[tuple[int, int]] = []
    for start, count in sorted(divmod(r, RUN) for r in runs):
        end = start + count + size - 1
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes, and a digest of the rest."""
    found = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Pack token sequences of fixed length from documents, wasting as little as possible."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from platewise.llm.rows import documents, map_rows
from platewise.llm.scratch import stored
from platewise.llm.words import id_encoder, packed, tokenizer_file

#: Underfull bins that one task merges at most.
BINS_PER_TASK = 100_000


def token_pieces(
    df: DataFrame,
    tokenizer: str | None = None,
    size: int = 1024,
    end: int = 2,
    with_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every text's token ids, closed by ``end``, in pieces of at most ``size`` tokens.

    Only texts with more tokens are cut; then all pieces but the first have ``size`` tokens.
    Gives piece (from 0), start (tokens of the text before it), length, a CRC-32 of its ids as
    little-endian 32-bit integers and, if asked for, the ids. A null text is one piece with
    the end token. Only ``key`` is kept besides.
    """
    file = df.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    last = packed([end])

    def make():
        encoder = id_encoder(file.value)

        def of(t: str | None) -> tuple[list]:
            ids = b"".join([*encoder.parts(t or ""), last])
            n, pieces, start = len(ids) // 4, [], 0
            stop = n % size or size
            while start < n:
                part = ids[4 * start : 4 * stop]
                values = [np.frombuffer(part, "<u4")] if with_ids else []
                pieces.append((len(pieces), start, stop - start, crc32(part), *values))
                start, stop = stop, stop + size
            return (pieces,)

        return of

    fields = "piece: int, start: long, length: long, ids_crc32: long" + ", ids: array<int>" * with_ids
    return map_rows(df, [key], text, make, f"pieces array<struct<{fields}>>").select(key, F.inline("pieces"))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put items, longest first, where they leave the least room. Gives each item's bin and
    offset, and what each bin holds."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    held: list[int] = []
    room: list[list[int]] = [[] for _ in range(size + 1)]  # bins by the room they have left
    some = 0  # bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fits := some >> n:
            r = n + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                some ^= 1 << r
        else:
            r, b = size, len(held)
            held.append(0)
        bins[i], offsets[i] = b, held[b]
        held[b] += n
        if r > n:
            room[r - n].append(b)
            some |= 1 << (r - n)
    return bins, offsets, np.array(held, np.int64)


def _fit_partitions(df: DataFrame, size: int) -> DataFrame:
    """Best-fit within each partition: adds bin, offset and held (what the bin holds)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [*batches]) else None
        if table is None or not table.num_rows:
            return
        bins, offsets, held = best_fit(table["length"].to_numpy(), size)
        first = TaskContext.get().partitionId() << 40
        for name, column in (("bin", bins + first), ("offset", offsets), ("held", held[bins])):
            table = table.append_column(name, pa.array(column))
        yield from table.to_batches(max_chunksize=50_000)

    added = [StructField(name, LongType()) for name in ("bin", "offset", "held")]
    return df.mapInArrow(run, StructType(df.schema.fields + added))


def pack(items: DataFrame, size: int = 1024, nearly_full: int = 4) -> DataFrame:
    """Assign items of a ``length`` from 1 to ``size`` to as few sequences of ``size`` as it can.

    Each partition first packs its own items. Bins with at most ``nearly_full`` places left are
    done; the others become items themselves and are merged by fewer and fewer tasks, until
    one task has seen all that are left or merging no longer helps. Adds ``sequence_id`` and
    ``offset``; every sequence is filled from 0 without gaps. Items should be narrow rows, as a
    task holds those of its partition; columns named bin, held, offset or sequence_id
    are replaced. An empty table gives an empty one.
    """
    items = items.drop("bin", "held", "offset", "sequence_id")
    placed = stored(_fit_partitions(items, size), "placed")
    open_bins = placed.where((F.col("offset") == 0) & (F.col("held") < size - nearly_full))
    # Where each bin that was open after the first round has gone: its place in a larger one.
    moves = open_bins.select("bin", F.col("bin").alias("top"), F.lit(0).cast("long").alias("shift"), F.col("held").alias("length"))
    is_open = (F.col("shift") == 0) & (F.col("length") < size - nearly_full)  # one row for each bin
    count, level = moves.count(), 1
    while count:
        tasks = -(-count // BINS_PER_TASK)
        tops = moves.where(is_open).select("top", "length")
        merged = _fit_partitions(tops.repartition(tasks), size)
        merged = merged.select("top", (F.col("bin") + F.lit(level << 60)).alias("parent"), F.col("offset").alias("by"), "held")
        moves = stored(
            moves.join(stored(merged, "merged"), "top", "left").select(
                "bin",
                F.coalesce("parent", "top").alias("top"),
                (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"),
                F.coalesce("held", "length").alias("length"),
            ),
            "moves",
        )
        left = moves.where(is_open).count()
        if tasks == 1 or left > 0.98 * count or level == 7:
            break
        count, level = left, level + 1
    return (
        placed.join(moves.select("bin", "top", "shift"), "bin", "left")
        .withColumn("sequence_id", F.coalesce("top", "bin"))
        .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .drop("bin", "held", "top", "shift")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return pack(token_pieces(documents(spark, folder))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )

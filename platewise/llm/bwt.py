"""Find repeated passages by merging Burrows-Wheeler transforms."""

from __future__ import annotations

import numpy as np

#: Bytes of text whose transform is built by sorting; larger texts are merged from such shards.
SHARD = 1 << 15


def _sort_rotations(code: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The order of all rotations of some strings, by doubling the length that is compared.

    ``start`` and ``length`` give for each position the string that it lies in.
    """
    at = np.arange(len(code)) - start
    rank = np.zeros(len(code), np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | code[start + (at + i) % length]
    done, most = 8, 2 * int(length.max())
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.concatenate([[0], np.cumsum(rank[order][1:] != rank[order][:-1])])
        if new[-1] == len(code) - 1 or done >= most:
            return order
        rank = np.empty(len(code), np.uint64)
        rank[order] = new
        rank = rank << np.uint64(32) | rank[start + (at + done) % length]
        done *= 2


def repeated_windows(strings: list[bytes], size: int) -> list[np.ndarray]:
    """For each string, which of its windows of ``size`` bytes (an even number) occur earlier:
    in a string before it, or before them in the same one. Strings must differ.

    Each shard of strings has its transform: the bytes before all its rotations, in sorted
    order. To merge them, only the interleaving of the shards is refined: reading the
    transforms in the current order and sorting by the two bytes read gives an order that
    is right for two bytes more. Places where neighbours differ are carried along, so after
    ``size / 2`` rounds the runs between them are the windows with a common prefix of ``size``.
    """
    lengths = np.array([len(s) + 1 for s in strings])
    starts = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)  # no UTF-8 text has this byte
    used = np.zeros(256, np.uint8)
    used[np.unique(text)] = 1
    code = (np.cumsum(used) - 1).astype(np.uint8)[text]
    start, length = np.repeat(starts, lengths), np.repeat(lengths, lengths)
    at = np.arange(len(text)) - start
    before = code[start + (at - 2) % length].astype(np.uint16) << 8 | code[start + (at - 1) % length]

    edges = [0, *(np.flatnonzero(np.diff((starts + lengths - 1) // SHARD)) + 1).tolist(), len(strings)]
    edges = [int(starts[e]) if e < len(strings) else len(text) for e in edges]
    sorted_ = []
    for a, b in zip(edges, edges[1:]):
        sorted_.append(a + _sort_rotations(code[a:b], start[a:b] - a, length[a:b]))
    places = np.concatenate(sorted_)
    transform = before[places]
    shard = np.repeat(np.arange(len(sorted_), dtype=np.uint8 if len(sorted_) < 256 else np.uint16), [len(s) for s in sorted_])

    read, run = np.empty_like(transform), np.zeros(len(text), np.int32)
    for _ in range(size // 2):
        read[np.argsort(shard, kind="stable")] = transform
        order = np.argsort(read, kind="stable")
        shard, seen, run = shard[order], read[order], run[order]
        run[1:] = np.cumsum((seen[1:] != seen[:-1]) | (run[1:] != run[:-1]))
        run[0] = 0
    merged = np.empty_like(places)
    merged[np.argsort(shard, kind="stable")] = places

    whole = (at + size < length)[merged]  # windows that end within their string
    first = np.where(whole, merged, len(text))
    first = np.minimum.reduceat(first, np.flatnonzero(np.diff(run, prepend=-1)))[run]
    repeated = np.zeros(len(text), bool)
    repeated[merged] = whole & (first < merged)
    return [repeated[a : a + n - size] for a, n in zip(starts.tolist(), lengths.tolist())]

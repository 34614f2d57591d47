"""CRC-32 of any part of an array of bytes, from checksums stored in one pass over it.

A CRC is linear over GF(2): the checksum of a whole is that of its first part, shifted by the
length of the second, plus that of the second. Shifting and adding once more cancels the first part.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0xEDB88320
ONES = np.uint32(0xFFFFFFFF)
BLOCK = 64


def _byte_step() -> np.ndarray:
    """How each value of the lowest byte changes a checksum that takes in one more byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


STEP = _byte_step()


def _apply(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """``crc`` shifted by a table with four rows, one for each of its bytes."""
    a, b, c, d = (shift[i].take(crc >> np.uint32(8 * i) & np.uint32(255)) for i in range(4))
    return a ^ b ^ c ^ d


def _short_shifts() -> np.ndarray:
    """Tables of shifts by 0 to ``BLOCK`` bytes."""
    table = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(BLOCK):
        table.append(STEP[table[-1] & 255] ^ table[-1] >> 8)
    return np.array(table)


SHORT = _short_shifts()


def _long_shifts() -> list[np.ndarray]:
    """Tables of shifts by ``BLOCK`` bytes, twice as many, and so on."""
    table = [SHORT[BLOCK]]
    for _ in range(40):
        table.append(_apply(table[-1], table[-1]))
    return table


LONG = _long_shifts()


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums after as many zero bytes as ``length`` says for each."""
    row = (length % BLOCK) * 1024
    flat = SHORT.ravel()
    made = flat.take(row + (crc & np.uint32(255)))
    for i in (1, 2, 3):
        made ^= flat.take(row + 256 * i + (crc >> np.uint32(8 * i) & np.uint32(255)))
    blocks, k = length // BLOCK, 0
    while (left := np.flatnonzero(blocks >> k)).size:
        odd = left[(blocks[left] >> k & 1).astype(bool)]
        made[odd] = _apply(LONG[k], made[odd])
        k += 1
    return made


class RunningCrc:
    """The checksum of every prefix of ``data``."""

    def __init__(self, data: np.ndarray):
        rows = -(-len(data) // BLOCK)
        columns = np.zeros((BLOCK, rows), np.uint8)
        columns.T.flat[: len(data)] = data
        # Blocks are scanned side by side, each from 0; the checksums before them follow by doubling.
        self.within = np.zeros((BLOCK + 1, rows), np.uint32)
        for i in range(BLOCK):
            crc = self.within[i]
            self.within[i + 1] = STEP.take((crc ^ columns[i]) & np.uint32(255)) ^ crc >> np.uint32(8)
        total, far = self.within[BLOCK].copy(), 0
        while 1 << far < rows:
            total[1 << far :] ^= _apply(LONG[far], total[: -(1 << far)])
            far += 1
        self.before = np.concatenate([np.zeros(1, np.uint32), total])

    def prefix(self, end: np.ndarray) -> np.ndarray:
        block, rest = np.divmod(end, BLOCK)
        within = self.within[rest, np.minimum(block, self.within.shape[1] - 1)]
        return np.where(rest == 0, self.before[block], within ^ shifted(self.before[block], rest))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """``zlib.crc32`` of each ``data[start:end]``."""
        return self.prefix(end) ^ shifted(self.prefix(start) ^ ONES, end - start) ^ ONES

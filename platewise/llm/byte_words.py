"""Find the words of many texts at once, as spans of one array of bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE, BREAK = 0x20, 0x0A


def byte_classes(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte counts as: A to Z as lower case, ``spaces`` as a space between words,
    ``breaks`` as a break that no phrase crosses, and all others as themselves."""
    classes = np.arange(256, dtype=np.uint8)
    classes[ord("A") : ord("Z") + 1] += 32
    classes[list(spaces)] = SPACE
    classes[list(breaks)] = BREAK
    return classes


@dataclass(frozen=True)
class Words:
    """The words of several texts in order. ``data`` holds all texts with one space between the
    words of a piece; word i covers ``data[start[i]:end[i]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    piece: np.ndarray

    def runs(self, n: int) -> np.ndarray:
        """The first words of all runs of ``n`` words within a piece."""
        first = np.arange(max(0, len(self.start) - n + 1))
        return first[self.piece[first] == self.piece[first + n - 1]]


def find_words(texts: list[bytes], classes: np.ndarray) -> Words:
    data = classes[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    data[ends] = BREAK
    kept = data != SPACE
    kept[1:] |= kept[:-1].copy()
    ends = np.cumsum(kept)[ends] - 1
    data = data[kept]
    inside = (data != SPACE) & (data != BREAK)
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # a break is last, so words have ended
    start, end = edges[::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(ends, start), np.cumsum(data == BREAK)[start])


def text_groups(texts: pa.Array, size: int = 1 << 22) -> Iterator[tuple[slice, list[bytes]]]:
    """Neighbouring texts of about ``size`` bytes together, or one longer text; null is empty."""
    found, first, total = [], 0, 0
    for i, text in enumerate(texts.cast(pa.binary())):
        found.append(text.as_py() or b"")
        total += len(found[-1])
        if total >= size or i == len(texts) - 1:
            yield slice(first, i + 1), found
            found, first, total = [], i + 1, 0

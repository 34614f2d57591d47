"""Fingerprints of documents that show whether, how much and where two texts differ.

A fingerprint is a Merkle tree: leaves are hashes of paragraphs (long ones are cut after
sentences, and long stretches without these at places set by their characters), each section's hash covers its leaves, and the root's covers all sections. It is
written as ``root|section:leaf.leaf|section:leaf``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

#: A paragraph up to its line break, or a part of it of at least 60 characters up to the
#: end of a sentence. The parts make up the whole text.
PART = re.compile(r"[^\n]{1,60}[^\n.!?]*[.!?]*\n?|\n")
#: The least and most characters of a piece that is cut from a longer part.
LEAST, MOST = 40, 100


def parts(text: str) -> list[str]:
    """The pieces of a text that have a leaf each, none longer than ``MOST``.

    A longer part is cut behind the character that has, with the three before it, the least
    hash within reach, so the same cuts are found again soon after an edit.
    """
    found: list[str] = []
    hashes = None
    end = 0
    for part in PART.findall(text):
        start, end = end, end + len(part)
        if len(part) > MOST:
            if hashes is None:
                codes = np.frombuffer(("\0\0\0" + text).encode("utf-32-le", "surrogatepass"), np.uint32)
                hashes = np.zeros(len(text), np.uint32)
                for i in range(4):
                    hashes = (hashes + codes[i : i + len(text)]) * np.uint32(0x9E3779B1)
                    hashes ^= hashes >> np.uint32(15)
            while end - start > MOST:
                cut = start + LEAST + int(hashes[start + LEAST - 1 : start + MOST].argmin())
                found.append(text[start:cut])
                start = cut
        found.append(text[start:end])
    return found


def fingerprint(text: str | None) -> str:
    """The tree of a text. Equal texts have equal fingerprints; a null text counts as empty.

    A section ends behind a leaf whose hash is divisible by 8, so text that is put in or
    taken out changes only the section that it stands in.
    """
    leaves = [xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) for p in parts(text or "")]
    sections, start = [], 0
    for i, leaf in enumerate(leaves, 1):
        if leaf % 8 == 0 or i == len(leaves):
            part = leaves[start:i]
            whole = xxh3_64_intdigest(b"".join(x.to_bytes(8) for x in part))
            sections.append(f"{whole:016x}:" + ".".join(f"{x >> 32:08x}" for x in part))
            start = i
    root = xxh3_128_hexdigest("|".join(s[:16] for s in sections))
    return "|".join([root, *sections])


def _branches(a: str, b: str) -> tuple[Counter, Counter, int]:
    """The sections that only one of two trees has, and how many leaves the others have."""
    x, y = Counter(a.split("|")[1:]), Counter(b.split("|")[1:])
    return x - y, y - x, sum(n * (s.count(".") + 1) for s, n in (x & y).items())


def _leaves(sections: Counter) -> Counter:
    found: Counter = Counter()
    for section, n in sections.items():
        for leaf in section.partition(":")[2].split("."):
            found[leaf] += n
    return found


def likeness(a: str, b: str) -> float:
    """The share of leaves that two fingerprints have in common, from 0 to 1.

    Equal roots settle it; equal sections are counted without a look at their leaves.
    """
    if a[:32] == b[:32]:
        return 1.0
    x, y, same = _branches(a, b)
    x, y = _leaves(x), _leaves(y)
    total = 2 * same + x.total() + y.total()
    return 2 * (same + (x & y).total()) / total


def edits(a: str, b: str) -> tuple[list[int], list[int]]:
    """The leaves (by number, from 0) of each of two fingerprints that the other lacks."""
    x, y, _ = _branches(a, b)
    gone, new = _leaves(x) - _leaves(y), _leaves(y) - _leaves(x)
    return _places(a, gone), _places(b, new)


def _places(tree: str, wanted: Counter) -> list[int]:
    leaves = [leaf for section in tree.split("|")[1:] for leaf in section.partition(":")[2].split(".")]
    return [i for i, leaf in enumerate(leaves) if leaf in wanted]


def add_fingerprints(df: DataFrame, text: str = "text", compare: dict[str, str] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints, within the row.

    ``text`` becomes ``fingerprint``. Each column in ``compare`` becomes a column
    ``<name>_fingerprint`` and, as ``near_<name>``, its likeness to ``text``; the values of
    ``compare`` are the names. A null text counts as empty. Other columns stay; columns that
    have one of the new names already are replaced.
    """
    compare = compare or {}
    new = ["fingerprint", *(f"{n}_fingerprint" for n in compare.values()), *(f"near_{n}" for n in compare.values())]
    rest = [c for c in df.columns if c not in {text, *compare, *new}]
    rows = df.select(*rest, text, *compare)
    kinds = [StringType()] * (1 + len(compare)) + [DoubleType()] * len(compare)
    schema = StructType(rows.schema.fields[: len(rest)] + [StructField(n, k) for n, k in zip(new, kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, *others = ([fingerprint(t.as_py()) for t in c] for c in batch.columns[len(rest) :])
            near = [pa.array([*map(likeness, own, o)], pa.float64()) for o in others]
            made = [pa.array(x, pa.string()) for x in (own, *others)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(rest)] + made + near, names=schema.names)

    return rows.mapInArrow(run, schema)

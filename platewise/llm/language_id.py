"""Tell the language of texts by how well each language's statistics predict their bytes.

Prediction by partial matching: each language has a tree of byte contexts of varying length.
A byte is predicted from the longest context that the language has seen; if it never followed
there, an escape is paid and the next shorter context is asked. Once trained, counts stay
as they are, so the length of a text's code in each language is an exact sum over its bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from platewise.llm.rows import documents, map_rows
from platewise.llm.scratch import stored

BLOCK = 1 << 17
#: Languages that share one set of tables.
TOGETHER = 8


@dataclass(frozen=True)
class Tables:
    """The context trees of a few languages, joined to one automaton.

    Bytes that occur in no context share symbol 0. ``step[s, x]`` is the longest known
    context once symbol ``x`` has followed context ``s``; ``bits[s, x, l]`` is what ``x`` costs
    there in language ``l``.
    """

    symbols: np.ndarray
    step: np.ndarray
    bits: np.ndarray
    depth: int

    def code_lengths(self, text: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the whole text, which follows ``depth`` zeros."""
        several, width = self.bits.shape[2], self.step.shape[1]
        total = np.zeros(several)
        for at in range(self.depth, len(text), BLOCK):
            end = min(at + BLOCK, len(text))
            part = self.symbols[text[at - self.depth : end]]
            state = np.zeros(end - at, np.int64)
            for i in range(self.depth):
                state = self.step.ravel().take(state * width + part[i : i + end - at])
            places = state * width + part[self.depth :]
            total += self.bits.reshape(-1, several).take(places, 0).sum(0, dtype=np.float64)
        return total


@dataclass(frozen=True)
class Model:
    """Languages in order, and the tables of each ``TOGETHER`` of them."""

    languages: list[str]
    tables: list[Tables]

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        x = np.concatenate([np.zeros(self.tables[0].depth, np.uint8), np.frombuffer(text, np.uint8)])
        return np.concatenate([t.code_lengths(x) for t in self.tables])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code, and its probability given that all are
        equally likely beforehand; ``und`` with 0 for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        bits = self.code_lengths(text.encode())
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _grams(text: bytes, depth: int) -> np.ndarray:
    """Every context of up to ``depth`` bytes with the byte after it, packed behind a 1."""
    x = np.frombuffer(text, np.uint8).astype(np.int64)
    found, gram = [], np.ones(len(x) + 1, np.int64)
    for n in range(1, min(depth + 1, len(x)) + 1):
        gram = gram[:-1] << 8 | x[n - 1 :]
        found.append(gram)
    return np.concatenate(found) if found else gram[:0]


def _count_grams(df: DataFrame, depth: int) -> DataFrame:
    """How often each byte follows each context, per language (columns lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts[lang].append(_grams(text.encode(), depth))
            for lang, parts in texts.items():
                gram, n = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array([lang] * len(gram)), pa.array(gram), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counted = df.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(
    df: DataFrame,
    texts_per_language: int = 600,
    depth: int = 4,
    table_mb: int = 24,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> Model:
    """Fit a model on labelled texts; rows without a text or a language are passed over.

    Of each language about ``texts_per_language`` whole texts are used, chosen by a hash of
    their key and text. Contexts are kept from the most frequent on, as many as ``table_mb``
    of tables hold for each eight languages, so more languages do not shorten the contexts of
    others. The driver receives counts of that sample only, eight languages at a time.
    """
    known = df.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    known = known.where("lang is not null and text is not null and text != ''")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], [])
    share = F.element_at(F.create_map(*(F.lit(x) for l, n in sizes.items() for x in (l, texts_per_language / n))), F.col("lang"))
    chosen = known.where(F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = stored(_count_grams(chosen, depth), "contexts")
    languages = sorted(sizes)
    groups = [languages[i : i + TOGETHER] for i in range(0, len(languages), TOGETHER)]
    tables = []
    for group in groups:
        number = F.array_position(F.lit(group), F.col("lang")).cast("byte").alias("number")
        part = counts.where(F.col("lang").isin(group)).select(number, "gram", "n").toArrow()
        number, gram, n = (part.column(i).to_numpy() for i in range(3))
        tables.append(build(number - 1, gram, n, len(group), depth, table_mb))
    return Model(languages, tables)


def build(numbers: np.ndarray, grams: np.ndarray, counts: np.ndarray, several: int, depth: int, table_mb: float) -> Tables:
    """The tables of ``several`` languages from how often each byte follows each context."""
    used = np.unique(grams & 255)
    symbols = np.zeros(256, np.int16)
    symbols[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1

    # A context is as frequent as the bytes that follow it are together. As every part of a
    # frequent context is as frequent, a threshold keeps the trees whole.
    order = np.lexsort((numbers, grams >> 8))
    numbers, grams, counts = numbers[order], grams[order], counts[order]
    context, first = np.unique(grams >> 8, return_index=True)
    weight = np.add.reduceat(counts, first) if len(first) else counts
    most = max(1, int(table_mb * 1e6 / (width * (several + 1) * 4)))
    least = np.sort(weight)[-most - 1] + 1 if len(weight) > most else 1
    last = np.append(first[1:], len(grams))
    seen = {int(c): slice(i, j) for c, i, j, w in zip(context, first, last, weight) if w >= least}

    order = sorted(seen.keys() | {1})  # shorter contexts first
    state = {c: i for i, c in enumerate(order)}
    step = np.zeros((len(order), width), np.int32)
    bits = np.full((len(order), width, several), 8.0, np.float32)  # any byte, where nothing is known
    for c, i in state.items():
        if c > 1:
            n = c.bit_length() - 9  # drop the oldest byte
            shorter = state[c & ((1 << n) - 1) | 1 << n]
            step[i], bits[i] = step[shorter], bits[shorter]
        if c.bit_length() <= 8 * depth:
            for b in used.tolist():
                if c << 8 | b in state:
                    step[i, symbols[b]] = state[c << 8 | b]
        here = seen.get(c, slice(0, 0))
        x, l, n = symbols[grams[here] & 255], numbers[here], counts[here]
        kinds, total = np.bincount(l, minlength=several), np.bincount(l, n, several)
        known = kinds > 0
        bits[i][:, known] += np.log2((total + kinds)[known] / kinds[known])
        bits[i, x, l] = np.log2((total + kinds)[l] / n)
    return Tables(symbols, step, bits, depth)


def identify(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every text and its probability; ``und`` and 0 where a text is null or
    has no letter. Repeated rows are judged alike; only ``key`` is kept besides, which may be a
    struct of the whole row that holds the text (``key="document", text="document.text"``)."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return map_rows(df, [key], text, lambda: shared.value.predict, "lang_pred string, score double")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the two thirds that are not held out."""
    docs = documents(spark, folder)
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

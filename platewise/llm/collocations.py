"""Mine phrases whose words occur together far more often than apart.

Phrases are counted by fingerprint (Rabin-Karp): one pass over a text stores polynomial hashes of
its prefixes, and two of these give the hash of any phrase. Only fingerprints, counts and pointers
to a text are shuffled. The few phrases that prove frequent are then read from the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from platewise.llm.byte_words import byte_classes, find_words, text_groups
from platewise.llm.places import numbered
from platewise.llm.rows import documents
from platewise.llm.scratch import stored

#: Words end at spaces and tabs, phrases at punctuation and line breaks.
CLASSES = byte_classes(spaces=b" \t", breaks=b".,;:!?\n\x0b\x0c\r")
BASE, PRIME = 0x9E3779B97F4A7C15, np.uint64((1 << 31) - 1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, ...]:
    """Powers of the base and of its inverse, modulo 2**64 and modulo the prime."""
    made = []
    for modulus in (1 << 64, int(PRIME)):
        for factor in (BASE, pow(BASE, -1, modulus)):
            power, size = np.ones(n, np.uint64), 1
            while size < n:  # n is a power of two
                power[size : size * 2] = power[:size] * np.uint64(pow(factor, size, modulus))
                if modulus == PRIME:
                    power[size : size * 2] %= PRIME
                size *= 2
            made.append(power)
    return tuple(made)


@lru_cache(maxsize=10_000)
def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


class Phrases:
    """All phrases of some texts, known by two hashes: a fingerprint and a check modulo a prime."""

    def __init__(self, texts: list[bytes], langs: list[str], bits: int):
        self.words = find_words(texts, CLASSES)
        data, self.mask = self.words.data, np.uint64((1 << bits) - 1)
        self.powers = _powers(1 << max(20, len(data).bit_length()))
        self.seed = np.array([_seed(lang) for lang in langs], np.uint64)[self.words.text]
        terms = data.astype(np.uint64) + np.uint64(1)
        self.wide = np.cumsum(np.append(np.uint64(0), terms * self.powers[0][: len(data)]), dtype=np.uint64)
        terms = terms * self.powers[2][: len(data)] % PRIME
        self.narrow = np.cumsum(np.append(np.uint64(0), terms), dtype=np.uint64)

    def hashes(self, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the phrases of ``n`` words from these words on, by language."""
        start, seed = self.words.start[first], self.seed[first]
        end = self.words.end[first + n - 1] if n else start
        wide = (self.wide[end] - self.wide[start]) * self.powers[1][start]
        narrow = (self.narrow[end] - self.narrow[start]) % PRIME * self.powers[3][start]
        return (wide ^ wide >> np.uint64(32)) + seed & self.mask, (narrow + seed % PRIME) % PRIME

    def of_length(self, n: int, frequent: np.ndarray | None = None) -> np.ndarray:
        """First words of the phrases of ``n`` words. Given a bit table of frequent phrases, those
        with a part one word shorter that is surely not among them are left out."""
        first = self.words.runs(n) if n else np.arange(len(self.words.start))
        if frequent is None:
            return first
        shorter = self.words.runs(n - 1)
        place = self.hashes(shorter, n - 1)[0] & np.uint64(len(frequent) * 8 - 1)
        known = np.zeros(len(self.words.start), bool)
        known[shorter] = frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
        return first[known[first] & known[first + 1]]


def _count(df: DataFrame, lengths: range, frequent: np.ndarray | None, bits: int) -> DataFrame:
    """How often each phrase of these lengths occurs, with a pointer to a text that has it."""
    shared = df.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, langs = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for rows, texts in text_groups(batch.column(2), 1 << 19):
                phrases = Phrases(texts, langs[rows], bits)
                for n in lengths:
                    first = phrases.of_length(n, shared.value)
                    wide, narrow = phrases.hashes(first, n)
                    order = np.argsort(wide)
                    wide, narrow, first = wide[order], narrow[order], first[order]
                    new = np.flatnonzero(np.append(True, (wide[1:] != wide[:-1]) | (narrow[1:] != narrow[:-1]))[: len(wide)])
                    text = at[rows][phrases.words.text[first[new]]]
                    made = [wide[new].view(np.int64), narrow[new].astype(np.int32), np.diff(new, append=len(wide)), text]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in made], names=["print", "check", "n", "at"])

    rows = df.mapInArrow(run, "print long, check int, n long, at long")
    return rows.groupBy("print", "check").agg(F.sum("n").alias("n"), F.min("at").alias("at"))


def _bit_table(frequent: DataFrame, size: int) -> np.ndarray:
    """A table of ``size`` bits, with those set that fingerprints of frequent phrases lead to."""
    place = F.col("print").bitwiseAND(size - 1)
    blocks = frequent.groupBy(F.shiftright(place, 15).cast("int").alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits")
    )
    table = np.zeros((size >> 15, 1 << 12), np.uint8)
    for block, bits in blocks.toLocalIterator():
        table[block] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _read(df: DataFrame, frequent: DataFrame, lengths: range, bits: int) -> DataFrame:
    """The words of frequent phrases, read from the texts that their pointers name."""
    wanted = frequent.groupBy("at").agg(F.collect_list(F.struct("print", "check", "n")).alias("wanted"))
    schema = "print long, check int, lang string, phrase string, words int, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text, wanted in zip(*(batch.column(i) for i in (1, 2, 3))):
                counts = {(p["print"], p["check"]): p["n"] for p in wanted.as_py()}
                phrases = Phrases([(text.as_py() or "").encode()], [lang.as_py()], bits)
                prints = np.array([p for p, _ in counts], np.int64)
                words = phrases.words
                for n in lengths:
                    first = phrases.of_length(n)
                    wide, narrow = phrases.hashes(first, n)
                    for i in np.flatnonzero(np.isin(wide.view(np.int64), prints)):
                        key = int(wide[i].view(np.int64)), int(narrow[i])
                        if key in counts:
                            end = words.end[first[i] + n - 1] if n else words.start[first[i]]
                            phrase = words.data[words.start[first[i]] : end].tobytes().decode()
                            found.append((*key, lang.as_py(), phrase, n, counts.pop(key)))
            columns = zip(*found) if found else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    fields = to_arrow_schema(_parse_datatype_string(schema))
    kinds, names = fields.types, fields.names
    return df.join(wanted, "at").select("at", "lang", "text", "wanted").mapInArrow(run, schema).dropDuplicates(["print", "check"])


def frequent_phrases(
    df: DataFrame,
    least: int = 10,
    words: int = 3,
    bits: int = 64,
    table_bits: int = 1 << 27,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """All phrases of up to ``words`` words with ``least`` occurrences or more, per language:
    lang, phrase, words, n. The empty phrase occurs once for each word of its language.

    Phrases of three words or more are counted only if their parts may be frequent, by a table
    of ``table_bits`` bits (a power of two); a table that is too small costs time, not results.
    Fingerprints have ``bits`` bits; phrases that share one are told apart by a second hash.
    """
    at, name = F.xxhash64(key, text).alias("at"), F.coalesce(lang, F.lit("und")).alias("lang")
    docs = df.select(at, name, F.col(text).alias("text"))
    frequent = stored(_count(docs, range(min(words, 2) + 1), None, bits).where(F.col("n") >= least), "phrases")
    for n in range(3, words + 1):
        longer = _count(docs, range(n, n + 1), _bit_table(frequent, table_bits), bits).where(F.col("n") >= least)
        frequent = frequent.unionByName(stored(longer, "phrases"))
    return _read(docs, frequent, range(words + 1), bits).drop("print", "check")


def _part(first: str, length: str) -> Column:
    """A run of a phrase's words."""
    return F.expr(f"concat_ws(' ', slice(split(phrase, ' '), {first}, {length}))")


def collocations(df: DataFrame, least: int = 10, words: int = 3, share: int = 50, top: int = 2000, **names) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``words`` words by how much they stick together.

    A phrase with a occurrences, cut into parts with l and r, scores a * a / (l * r) in
    millionths at its weakest cut (of equal ones the first). Phrases that stand in a longer
    frequent one for ``share`` percent of their occurrences or more are left out. n counts the
    words of the language. Ties go to the more frequent phrase, then to byte order. Null texts
    are empty, a null language is ``und``; repeated rows count each time.
    """
    phrases = stored(frequent_phrases(df, least, words, **names), "frequent")
    count = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").cast("decimal(15,0)").alias(name))
    found = phrases.where("words > 1").withColumnRenamed("n", "a")

    cuts = found.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"left": _part("1", "k"), "right": _part("k + 1", "words - k")})
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    score = F.expr("(1000000 * cast(a AS decimal(15,0)) * cast(a AS decimal(15,0))) div (l * r)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = found.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("from", F.explode(F.expr("sequence(1, words - size + 1)")))
    inner = inner.groupBy("lang", _part("from", "size").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {share} * a")

    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("lang"), F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = numbered(kept, order, by="lang").where(F.col("place") < top)
    total = phrases.where("words = 0").select("lang", "n")
    rank = (F.col("place") + 1).alias("rank")
    numbers = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return ranked.join(F.broadcast(total), "lang").select("lang", rank, "phrase", *numbers)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the corpus."""
    return collocations(documents(spark, folder))

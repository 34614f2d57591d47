"""Token counts of documents without moving any text or word between executors."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from platewise.llm.rows import documents, map_rows
from platewise.llm.words import TextEncoder, Words, special_tokens, tokenizer_file


def frequent_lengths(file: str) -> dict[str, int]:
    """Token counts of the words that a tokenizer knows best.

    A vocabulary lists the strings that were most frequent when it was trained. Those that
    start with a space are whole words; each is counted once here for all workers. The
    table is no larger than the vocabulary.
    """
    t = Tokenizer.from_str(file)
    known = [t.decode([i]) for s, i in t.get_vocab().items() if s.startswith("Ġ") and s.count("Ġ") == 1]
    known = [w[1:] for w in known if w[1:].strip() and "�" not in w]
    counted = t.encode_batch([" " + w for w in known], add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(known, counted)}


@lru_cache(maxsize=2)
def _counter(file: str, known: tuple) -> TextEncoder:
    t = Tokenizer.from_str(file)
    cut = t.model.tokenize
    words = Words(lambda w: len(t.encode(w, add_special_tokens=False).ids), lambda w: len(cut(w)), dict(known))
    return TextEncoder(words, dict.fromkeys(special_tokens(t), 1))


def count_tokens(
    df: DataFrame, tokenizer: str | None = None, limit: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Counts equal those of the tokenizer library on the whole text without begin or end
    tokens. Lengths of frequent words are broadcast; each worker encodes other words once
    and keeps their lengths. A null text counts as empty: 0 bytes and 0 tokens. Repeated
    rows are counted each; columns besides ``key`` and ``text`` are left out.
    """
    file = tokenizer_file(tokenizer)
    shared = df.sparkSession.sparkContext.broadcast((file, tuple(frequent_lengths(file).items())))

    def make():
        counter = _counter(*shared.value)

        def of(t: str | None) -> tuple[int, int, bool]:
            n = sum(counter.parts(t or ""))
            return len((t or "").encode()), n, n > limit

        return of

    return map_rows(df, [key], text, make, "n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return count_tokens(documents(spark, folder))

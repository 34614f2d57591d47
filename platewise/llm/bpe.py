"""Byte-pair encoding by an automaton over tokens, and decoding.

The automaton accepts, of all ways to cut a text into tokens, only the one that the merge
rules produce. It starts with one state that accepts any bytes; each merge ``u v -> uv``, in
order, then adds a gadget: a state that has ``u`` as an arc gets the arc ``uv``, which leads
to a copy of the state behind ``v``, and the state behind ``u`` loses its arc ``v``.
"""

from __future__ import annotations

import json
from functools import lru_cache
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from platewise.llm.rows import documents, map_rows
from platewise.llm.words import BYTE_CHARACTERS, TextEncoder, Words, packed, special_tokens, tokenizer_file


class MergeAutomaton:
    """States are named by the token that leads to them. A gadget is kept as the arc that
    ``uv`` was copied from (``u``), the state that its target was copied from (``v``) and the
    time of the merge, so the automaton takes memory in proportion to the merges. Arcs are
    worked out from the gadgets at first use and then read from a table."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        self.made, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.lost: dict[int, int] = {}  # time of the merge of a pair, by its key
        self.arcs: dict[int, bool] = {}
        self.endings = {s: i for s, i in vocabulary.items() if len(s) == 1}  # of tokens; -1: not a token itself
        for time, (u, v) in enumerate(merges):
            a, b, ab = vocabulary[u], vocabulary[v], vocabulary[u + v]
            self.lost[a << 32 | b] = time
            if self.made[ab] < 0:
                self.made[ab], self.left[ab], self.right[ab] = time, a, b
            self.endings[u + v] = ab
            for i in range(1, len(u + v)):
                self.endings.setdefault((u + v)[i:], -1)

    def arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that leads to ``state``."""
        until = len(self.lost)  # merges before this time have run
        while True:
            if self.lost.get(state << 32 | token, until) < until:
                return False
            copied, added = self.made[state], self.made[token]
            if copied == added == -1:
                return True
            if copied > added:
                until, state = copied, self.right[state]
            else:  # equal pairs merge from the left, so a loss in the same merge counts
                until, token = added + 1, self.left[token]

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-token, given as the tokenizer's characters for its bytes."""
        endings, arcs = self.endings, self.arcs
        if len(arcs) > 500_000:
            arcs.clear()
        last, starts = [0], [0]  # of the only accepted way to cut each prefix
        for end in range(1, len(word) + 1):
            start = end - 1
            while True:
                token = endings[word[start:end]]
                if token >= 0:
                    if not start:
                        break
                    key = last[start] << 32 | token
                    follows = arcs.get(key)
                    if follows is None:
                        follows = arcs[key] = self.arc(last[start], token)
                    if follows:
                        break
                start -= 1
            last.append(token)
            starts.append(start)
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end = starts[end]
        return ids[::-1]


class Codec:
    """Encodes texts to packed ids and decodes them again."""

    def __init__(self, file: str):
        model, tokenizer = json.loads(file)["model"], Tokenizer.from_str(file)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        automaton = MergeAutomaton(model["vocab"], merges)
        cut = tokenizer.pre_tokenizer.pre_tokenize_str
        specials = special_tokens(tokenizer)
        pieces: dict[str, bytes] = {}

        def encode(word: str) -> bytes:
            made = b""
            for piece, _ in cut(word):
                if piece not in pieces:
                    if len(pieces) > 200_000:
                        pieces.clear()
                    pieces[piece] = packed(automaton.encode(piece))
                made += pieces[piece]
            return made

        self.encoder = TextEncoder(Words(encode, lambda w: packed(automaton.encode(w))), {s: packed([i]) for s, i in specials.items()})
        byte = {c: b for b, c in BYTE_CHARACTERS.items()}
        self.labels = {i: bytes(byte[c] for c in s) for s, i in model["vocab"].items()}
        self.labels |= {i: s.encode() for s, i in specials.items()}

    def encode(self, text: str) -> bytes:
        return b"".join(self.encoder.parts(text))

    def decode(self, ids: bytes) -> str:
        labels = map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(labels).decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(file: str) -> Codec:
    return Codec(file)


def encode_texts(df: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's token ids as an array; a null text has none. Only ``key`` is kept besides."""
    file = df.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    def make():
        codec = _codec(file.value)
        return lambda t: (np.frombuffer(codec.encode(t or ""), "<u4"),)

    return map_rows(df, [key], text, make, "ids array<int>")


def decode_ids(df: DataFrame, tokenizer: str | None = None, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text of every array of token ids; null and empty arrays give an empty text."""
    file = df.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    def make():
        codec = _codec(file.value)
        return lambda x: (codec.decode(packed(x or [])),)

    return map_rows(df, [key], ids, make, "text string")


def token_digests(df: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number and digest of every text's token ids, and the digest of the text decoded from
    them, to tell whether a corpus survives a round trip without storing its tokens.

    A null text counts as empty. Repeated rows give repeated results.
    """
    file = df.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    def make():
        codec = _codec(file.value)

        def of(t: str | None) -> tuple[int, str, str]:
            ids = codec.encode(t or "")
            return len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()

        return of

    return map_rows(df, [key], text, make, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    return token_digests(documents(spark, folder))

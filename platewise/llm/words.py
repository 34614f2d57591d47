"""Encode texts word by word with a byte-level BPE tokenizer.

A byte-level tokenizer starts a new pre-token at each space that a visible character
follows. Texts may therefore be cut there, and each distinct word encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from struct import pack

from tokenizers import Tokenizer

from platewise.llm.rows import kept_by_worker

#: A space before a character that no Unicode version calls white space.
_BREAK = re.compile(" (?=[!-~¡-ᙿ⺀-⿯぀-﷿])")
_TAIL = ".,;:!?#*$%&|<>"


def _byte_characters() -> list[str]:
    """The characters that byte-level tokenizer files write for the bytes 0 to 255:
    visible Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


BYTE_CHARACTERS = dict(enumerate(_byte_characters()))


class _Blank(Exception):
    """A word of white space only, which may belong to a longer run."""


class Words(dict):
    """What each word that follows a space encodes to, computed at its first use.

    ``encode`` takes any text, ``encode_letters`` the tokenizer's characters for a space and
    letters, which are always one pre-token. Besides ``known`` at most twice ``limit`` words are
    held: when that many are new, those not used since the last time are dropped.
    """

    def __init__(self, encode: Callable, encode_letters: Callable, known: dict | None = None, limit: int = 300_000):
        super().__init__(known or {})
        self.encode, self.encode_letters, self.known, self.limit = encode, encode_letters, known or {}, limit
        self.before, self.tails = {}, {}

    def __missing__(self, word: str):
        made = self.before.get(word)
        if made is None:
            made = self._make(word)
        if len(word) <= 64:
            if len(self) > self.limit + len(self.known):
                self.before = dict(self)
                self.clear()
                self.update(self.known)
            self[word] = made
        return made

    def _make(self, word: str):
        if not word or word.isspace():
            raise _Blank
        if word.isalpha():
            return self.encode_letters("Ġ" + word.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        stem = word.rstrip(_TAIL)
        if len(stem) < len(word) and stem.isalpha():  # letters, then punctuation: two pre-tokens
            tail = word[len(stem) :]
            if tail not in self.tails:
                if len(self.tails) > 10_000:
                    self.tails.clear()
                self.tails[tail] = self.encode(tail)
            return self[stem] + self.tails[tail]
        return self.encode(" " + word)

    def parts(self, text: str) -> list:
        """The encodings of a text's words, in order."""
        first, *rest = text.split(" ")
        try:
            made = [*map(self.__getitem__, rest)]
        except _Blank:
            first, *rest = _BREAK.split(text)
            made = [self[w] for w in rest]
        return [self.encode(first), *made]


class TextEncoder:
    """Encodings of whole texts; special tokens inside a text count as the library counts them."""

    def __init__(self, words: Words, specials: dict):
        self.words, self.specials = words, specials
        self.cut = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    def parts(self, text: str) -> list:
        if not any(s in text for s in self.specials):
            return self.words.parts(text) if text else []
        made = []
        for part in self.cut.split(text):
            if part in self.specials:
                made.append(self.specials[part])
            elif part:
                made += self.words.parts(part)
        return made


def tokenizer_file(path: str | None) -> str:
    """The text of a tokenizer file; by default byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    parts = json.loads(text)
    cut = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return text


def special_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    added = tokenizer.get_added_tokens_decoder()
    if any(t.lstrip or t.rstrip or t.single_word for t in added.values()):
        raise ValueError("added tokens that take in neighbouring text are not supported")
    return {t.content: i for i, t in added.items()}


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


@kept_by_worker
def id_encoder(file: str) -> TextEncoder:
    """Encodes to packed ids. One for each worker and tokenizer, so tasks share its words."""
    t = Tokenizer.from_str(file)
    cut = t.model.tokenize
    words = Words(
        lambda w: packed(t.encode(w, add_special_tokens=False).ids), lambda w: packed([x.id for x in cut(w)])
    )
    return TextEncoder(words, {s: packed([i]) for s, i in special_tokens(t).items()})

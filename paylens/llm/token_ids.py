"""Token ids of whole texts from a tokenizer file, asking the tokenizers library once for each distinct word.

Both classes return what ``Tokenizer.encode(text, add_special_tokens=False)``
returns, as little-endian unsigned 32-bit integers. They rest on the fact that
no token spans the gap between two words. Results are remembered in a bounded
table, so that a task's memory does not grow with its input.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

REMEMBERED = 400_000
# A word of Latin letters, possibly followed by punctuation: it needs no normaliser and no splitting.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*\\-]*)")
_MARKS = b".,;:!?#$%&*-"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding, read once per Python process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """Letters that stand for the 256 bytes in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from U+0100 on, in ascending order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


_LETTERS = byte_letters()


def to_letters(text: str) -> str:
    """The UTF-8 bytes of a text as byte letters."""
    return text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(_LETTERS)


class _Remembered(dict):
    """Ids by word; the words of the last two spans of REMEMBERED new ones are kept."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class SpacelessEncoder:
    """For tokenizers that lower-case words, drop white space and mark the ends of words."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load(path)
        self.model = self.tokenizer.model
        self.known = _Remembered(self._word)
        self.marks = lru_cache(maxsize=1000)(self._piece)

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():
            small = word.lower()
            return self._piece(word.decode()) if small == word else self.known[small]
        bare = word.rstrip(_MARKS)
        if bare.isalpha():
            return self.known[bare.lower()] + self.marks(word[len(bare) :].decode())
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if plain is None:
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        letters, marks = plain.groups()
        if marks or letters != letters.lower():
            return self.known[letters.lower().encode()] + (self.marks(marks) if marks else b"")
        return self._piece(letters)

    def _piece(self, piece: str) -> bytes:
        return _packed([token.id for token in self.model.tokenize(to_letters(piece))])

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.known.__getitem__, text.split()))


class _Uneven(Exception):
    """White space other than single spaces and line feeds between words."""


class SpacedEncoder:
    """For byte-level tokenizers whose tokens hold the space before a word."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load(path)
        self.model = self.tokenizer.model
        self.first = _Remembered(lambda word: self._word(word, ""))
        self.later = _Remembered(lambda word: self._word(word, " "))
        self.marks = lru_cache(maxsize=1000)(self._piece)
        self.line_feed = _packed(self.tokenizer.encode("\n", add_special_tokens=False).ids)

    def _word(self, word: bytes, space: str) -> bytes:
        if word.isalpha():
            return self._piece(space + word.decode())
        bare = word.rstrip(_MARKS)
        if bare.isalpha():
            return (self.later if space else self.first)[bare] + self.marks(word[len(bare) :].decode())
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if plain is None:
            if not text or re.search(r"\s", text):
                raise _Uneven
            return _packed(self.tokenizer.encode(space + text, add_special_tokens=False).ids)
        letters, marks = plain.groups()
        if marks:
            return (self.later if space else self.first)[letters.encode()] + self.marks(marks)
        return self._piece(space + letters)

    def _piece(self, piece: str) -> bytes:
        letters = "Ġ" + piece[1:] if piece[0] == " " and piece.isascii() else to_letters(piece)
        return _packed([token.id for token in self.model.tokenize(letters)])

    def encode(self, text: bytes) -> bytes:
        if not text:
            return b""
        try:
            parts = []
            for line in text.split(b"\n"):
                words = line.split(b" ")
                parts.append(self.first[words[0]])
                parts.extend(map(self.later.__getitem__, words[1:]))
                parts.append(self.line_feed)
            return b"".join(parts[:-1])
        except _Uneven:
            return _packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def spaceless_encoder(path: str) -> SpacelessEncoder:
    """One encoder per file and Python process, so that later tasks find its words."""
    return SpacelessEncoder(path)


@lru_cache(maxsize=2)
def spaced_encoder(path: str) -> SpacedEncoder:
    """One encoder per file and Python process, so that later tasks find its words."""
    return SpacedEncoder(path)

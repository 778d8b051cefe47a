"""Byte-pair encoding by a depth-first walk over a trie of distinct words.

In byte-pair encoding, every prefix of a sequence of tokens is the encoding of
its own text. So the encoding of a word is known once the last token of each of
its prefixes is, and words that begin alike share those. The distinct words of
a batch are put in a trie and walked depth first; each node gets the one token
that ends there and fits behind the last token of the text before it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paylens.llm.text_arrays import slices
from paylens.llm.token_ids import load, to_letters

REMEMBERED = 400_000
# Bytes of text whose new words make one trie: the more words, the more prefixes they share.
TRIE_BYTES = 4 << 20
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*\\-]*)")


class TrieEncoder:
    """Encoder and decoder for a vocabulary file that lower-cases words and marks their ends.

    The file's own normaliser and splitter, run by the tokenizers library, cut
    words into pieces; merging is done here.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.texts = {i: text.encode() for text, i in self.ids.items()}
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.texts.update({i: text.encode() for text, i in self.special.items()})
        self.specials = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        # Inner tokens and those that end a word, by their letters.
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(self.suffix)}
        self.final = {t.removesuffix(self.suffix): i for t, i in self.ids.items() if t.endswith(self.suffix)}
        self.packed = {i: i.to_bytes(4, "little") for i in self.texts}
        self.inner_reach, self.final_reach = self._reach(self.inner), self._reach(self.final)
        self.ranks = {}
        self.halves = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (self.ids[left], self.ids[right])
            self.ranks[pair] = rank
            self.halves.setdefault(self.ids[left + right], (rank, *pair))
        self.tokenizer = load(path)
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    @staticmethod
    def _reach(tokens: dict[str, int]) -> dict[str, int]:
        """Length of the longest token with each set of four last letters."""
        reach: dict[str, int] = {}
        for text in tokens:
            if len(text) > 3:
                reach[text[-4:]] = max(len(text), reach.get(text[-4:], 4))
        return reach

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token while it is merged: (rank of the merge, id), from a single letter on."""
        if (token, side) not in self.edges:
            steps, at = [], token
            while at in self.halves:
                steps.append((self.halves[at][0], at))
                at = self.halves[at][side]
            self.edges[token, side] = [(-1, at), *reversed(steps)]
        return self.edges[token, side]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded.

        Both grow by merges in order of rank. They are torn up if a merge over
        the gap between them comes before the next merge inside either; of equal
        ranks, the merge further left comes first.
        """
        a, b = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        apart = True
        while apart:
            next_a = a[i + 1][0] if i + 1 < len(a) else len(self.ranks)
            next_b = b[j + 1][0] if j + 1 < len(b) else len(self.ranks)
            across = self.ranks.get((a[i][1], b[j][1]), len(self.ranks))
            if across < next_a and across <= next_b and across < len(self.ranks):
                apart = False
            elif i + 1 == len(a) and j + 1 == len(b):
                break
            elif next_a <= next_b:
                i += 1
            else:
                j += 1
        self.fitting[left, right] = apart
        return apart

    def _last_token(self, word: str, end: int, last: list[int], tokens: dict[str, int], reach: dict[str, int]) -> tuple[int, int]:
        """The token that ends the encoding of the first ``end`` letters, and where it starts."""
        for start in range(max(0, end - reach.get(word[max(0, end - 4) : end], 3)), end):
            token = tokens.get(word[start:end])
            if token is not None:
                if not start:
                    return token, start
                fits = self.fitting.get((last[start], token))
                if fits or fits is None and self.fits(last[start], token):
                    return token, start
        raise ValueError(f"the vocabulary has no letter {word[end - 1]!r}")

    def _walk(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of sorted distinct words.

        ``last`` and ``begin`` follow the path of the trie from its root to the
        present node: the last token of the text up to there, and where it
        starts. The ids of a word are read off backwards from its end.
        """
        last, begin, before = [-1], [0], ""
        for word in words:
            shared = 0
            for x, y in zip(word[:-1], before[:-1]):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], begin[shared + 1 :]
            for end in range(shared + 1, len(word)):
                token, start = self._last_token(word, end, last, self.inner, self.inner_reach)
                last.append(token)
                begin.append(start)
            token, at = self._last_token(word, len(word), last, self.final, self.final_reach)
            found = [self.packed[token]]
            while at:
                found.append(self.packed[last[at]])
                at = begin[at]
            yield word, b"".join(reversed(found))
            before = word

    def _pieces(self, word: bytes) -> list[str | int]:
        """A word cut into pieces of byte letters, and ids of special tokens written out in it."""
        if word.isalpha():
            return [word.decode().lower()]
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if plain:
            return [to_letters(piece) for piece in (plain[1].lower(), plain[2]) if piece]
        pieces, at = [], 0
        for match in [*self.specials.finditer(text), None]:
            part = text[at : match.start() if match else len(text)]
            if part:
                part = self.tokenizer.normalizer.normalize_str(part)
                pieces += [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            if match:
                pieces.append(self.special[match[0]])
                at = match.end()
        return pieces

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not known yet."""
        if len(self.words) > REMEMBERED:
            self.words, self.pieces, self.fitting = {}, {}, {}
        cut = {word: self._pieces(word) for word in words if word not in self.words}
        new = {piece for pieces in cut.values() for piece in pieces if isinstance(piece, str)}
        self.pieces.update(self._walk(sorted(new - self.pieces.keys())))
        for word, pieces in cut.items():
            self.words[word] = b"".join(
                [self.pieces[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in pieces]
            )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [text.split() for text in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> bytes:
        """The tokens of a text joined by spaces, which is how the library decodes a file without a decoder."""
        return b" ".join(map(self.texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def trie_encoder(path: str) -> TrieEncoder:
    """One encoder per file and Python process, so that later tasks find its words."""
    return TrieEncoder(path)


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return [text or b"" for text in batch.column(column).cast(pa.large_binary()).to_pylist()]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of each text: (doc_id, ids) for each row of ``docs`` (doc_id, text).

    ``ids`` holds little-endian unsigned 32-bit integers; it is empty for a null
    text and for one of white space alone. ``vocabulary`` is a file that every
    executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, limit=TRIE_BYTES):
                ids = encoder.encode(_texts(part, "text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, to the columns doc_id and ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = [encoder.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, ids binary, decoded string")

"""Encoding, packing and storing of tokens, against the tokenizers library and exact round trips."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from paylens.llm import bpe, packing, token_store
from paylens.llm.token_ids import SpacedEncoder, SpacelessEncoder

from .conftest import ODD_TEXTS


def library_ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    letters = "aabbcdeeinorstt" + "éüñß" + "AT" + ".,!'-" + "12" + "  \n\t"
    return ["".join(draw.choices(letters, k=draw.randrange(1, 120))) for _ in range(n)]


def test_encoders_agree_with_the_library(word_vocabulary, byte_vocabulary):
    texts = [text or "" for text in ODD_TEXTS[:8]] + random_texts(300)
    data = [text.encode() for text in texts]
    words = [e.ids for e in Tokenizer.from_file(word_vocabulary).encode_batch(texts, add_special_tokens=False)]
    both = [e.ids for e in Tokenizer.from_file(byte_vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert [unpack(ids) for ids in bpe.TrieEncoder(word_vocabulary).encode(data)] == words
    assert [unpack(SpacelessEncoder(word_vocabulary).encode(text)) for text in data] == words
    encoder = SpacedEncoder(byte_vocabulary)
    assert [unpack(encoder.encode(text)) for text in data] == both


def test_encode_and_decode_tables(odd, empty, word_vocabulary):
    rows = bpe.decode(bpe.encode(odd, word_vocabulary), word_vocabulary).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    library = Tokenizer.from_file(word_vocabulary)
    for row in rows:
        ids = library_ids(word_vocabulary, ODD_TEXTS[row.doc_id])
        assert unpack(row.ids) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, word_vocabulary).count() == 0


def test_windows_hold_every_token_once(odd, empty, word_vocabulary):
    pieces = packing.pack(odd.dropDuplicates(["doc_id"]).coalesce(1), word_vocabulary, capacity=64, group=8).collect()
    windows: dict[int, list] = {}
    texts: dict[int, dict[int, list[int]]] = {}
    for piece in pieces:
        windows.setdefault(piece.sequence_id, []).append(piece)
        texts.setdefault(piece.doc_id, {})[piece.start] = unpack(piece.ids)
    for members in windows.values():
        at = 0
        for piece in sorted(members, key=lambda p: p.offset):
            assert piece.offset == at and piece.length == len(piece.ids) // 4
            at += piece.length
        assert at == 64 or at < 64 and at.bit_count() == 1
    for doc, parts in texts.items():
        assert [i for start in sorted(parts) for i in parts[start]] == [*library_ids(word_vocabulary, ODD_TEXTS[doc]), 2]
    assert packing.pack(empty, word_vocabulary).count() == 0


def test_short_documents_in_many_tasks_need_no_padding(spark, word_vocabulary):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(60)], "doc_id long, text string").repartition(20)
    loads: dict[int, int] = {}
    for piece in packing.pack(docs, word_vocabulary).collect():
        loads[piece.sequence_id] = loads.get(piece.sequence_id, 0) + piece.length
    assert all(load.bit_count() == 1 for load in loads.values())


def test_a_very_long_word_encodes_like_the_library(word_vocabulary):
    word = "".join(random.Random(7).choices("acgt", k=100_000))
    tracemalloc.start()
    ids = bpe.TrieEncoder(word_vocabulary).encode([word.encode()])[0]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert unpack(ids) == library_ids(word_vocabulary, word)
    assert most < 150e6


@pytest.mark.parametrize("windows", [1, 3, 7])
def test_differencing_shares_out_evenly(windows):
    draw = random.Random(windows)
    sizes = [draw.randrange(1, 100) for _ in range(60)]
    members = packing.share_out(sizes, windows)
    assert sorted(i for window in members for i in window) == list(range(60))
    loads = [sum(sizes[i] for i in window) for window in members]
    assert max(loads) - min(loads) <= 5


def test_store_round_trip(spark, odd, empty, scratch, byte_vocabulary):
    token_store.write_store(odd, f"{scratch}/store", byte_vocabulary)
    rows = sorted(token_store.read_store(spark, f"{scratch}/store").collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == sorted([*range(len(ODD_TEXTS)), 4])
    at = 0
    for row in rows:
        assert row.start == at
        assert unpack(row.ids) == [*library_ids(byte_vocabulary, ODD_TEXTS[row.doc_id]), 0]
        at += row.n_tokens
    one = token_store.read_store(spark, f"{scratch}/store", [5]).collect()
    assert one == [row for row in rows if row.doc_id == 5]
    token_store.write_store(empty, f"{scratch}/empty", byte_vocabulary)
    assert token_store.read_store(spark, f"{scratch}/empty").count() == 0

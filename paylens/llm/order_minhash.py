"""Fingerprints that notice the order of a text, by order MinHash.

MinHash compares sets of k-mers and cannot tell a text from its paragraphs in
another order. Order MinHash numbers the occurrences of equal k-mers, selects
the k-mers with the smallest hashes, puts those back into the order of the text
and hashes them together. The share of equal hashes follows edit distance.

The hashes are spread over SLOTS by their first bits and the smallest ones are
taken in each slot, so that a text is hashed once and not once per slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.ranges import doc_bounds
from paylens.llm.text_arrays import mix, slices

KMER = 8
SLOTS = 64
TOGETHER = 2
_STEP = np.uint64(0xD1342543DE82EF95)


def fingerprint(text: bytes) -> np.ndarray:
    """SLOTS numbers of 16 bits; 0 stands for a slot without k-mers. A text shorter than a k-mer is one k-mer."""
    slots = np.zeros(SLOTS, dtype=np.uint16)
    if not text:
        return slots
    data = np.frombuffer(text + b"\0" * max(0, KMER - len(text)), dtype=np.uint8)
    kmers = mix(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, KMER)).view(np.uint64).ravel() + np.uint64(1))
    order = np.argsort(kmers)
    values = kmers[order]
    repeated = np.flatnonzero(values[1:] == values[:-1]) + 1
    if len(repeated):
        # Of equal k-mers, the first in the text is number 0, the next number 1 and so on.
        order = order[np.lexsort((order, values))]
        at = np.arange(len(values))
        first = at.copy()
        first[repeated] = 0
        number = at - np.maximum.accumulate(first)
        values = np.where(number > 0, mix(values + number.astype(np.uint64) * _STEP), values)
        again = np.argsort(values)
        values, order = values[again], order[again]
    begins = np.searchsorted(values, np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - SLOTS.bit_length() + 1))
    ends = np.append(begins[1:], len(values))
    chosen = begins[:, None] + np.arange(TOGETHER)
    there = chosen < ends[:, None]
    chosen = np.minimum(chosen, len(values) - 1)
    places = np.where(there, order[chosen], len(values))
    in_text = np.argsort(places, axis=1)
    hashes = np.take_along_axis(np.where(there, values[chosen], np.uint64(0)), in_text, axis=1)
    joined = np.zeros(SLOTS, dtype=np.uint64)
    for k in range(TOGETHER):
        joined = mix(joined * _STEP + hashes[:, k])
    return np.where(there[:, 0], (joined % np.uint64(65535)).astype(np.uint16) + 1, 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots among those filled in either; 1 for two empty texts."""
    filled = (a > 0) | (b > 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def as_text(slots: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits."""
    return slots.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of each text: (doc_id, fingerprint) per row of ``docs``; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                marks = [as_text(fingerprint(text or b"")) for text in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(marks, pa.string())], ["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, fingerprint string")


def in_order(docs: DataFrame) -> DataFrame:
    """Documents in ranges of doc_id, each sorted and followed by the first document of the next range.

    Adds ``part``, the range, and ``guest``, true for that extra row. The last
    range is followed by the first document of all. The driver handles one
    number per range. Rows with equal ids are ordered by text.
    """
    bounds = doc_bounds(docs)
    limits = F.array(*[F.lit(bound) for bound in bounds]).cast("array<double>")
    part = F.size(F.filter(limits, lambda bound: bound <= F.col("doc_id"))).cast("int")
    firsts = {row.part: row.first for row in docs.groupBy(part.alias("part")).agg(F.min("doc_id").alias("first")).collect()}
    used = sorted(firsts)
    before = {firsts[part_number]: used[i - 1] for i, part_number in enumerate(used)}
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    places = F.array(own)
    if before:
        pairs = [F.lit(value) for pair in before.items() for value in pair]
        earlier = F.try_element_at(F.create_map(*pairs), F.col("doc_id").cast("long"))
        places = F.when(earlier.isNull(), places).otherwise(F.array(own, F.struct(earlier.cast("int").alias("part"), F.lit(True).alias("guest"))))
    return (
        docs.select("doc_id", "text", F.inline(places))
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("part", "guest", "doc_id", "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each document against itself with its last quarter replaced.

    The last floor(n / 4) code points give way to as many from the beginning of
    the next document by doc_id (the first one, after the last). One row per
    row of ``docs`` (doc_id, text): doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the edited
    text and to the next document. Null counts as an empty text.
    """
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for piece in slices(batch):
                rows = []
                for part, guest, doc, text in zip(*[piece.column(c).to_pylist() for c in ("part", "guest", "doc_id", "text")]):
                    text = text or ""
                    slots = fingerprint(text.encode())
                    if held is not None and held[0] == part:
                        _, before, old, old_slots = held
                        cut = len(old) // 4
                        edited = old[: len(old) - cut] + text[:cut]
                        edited_slots = fingerprint(edited.encode()) if edited != old else old_slots
                        rows.append(
                            (before, len(old), edited, as_text(old_slots), as_text(edited_slots), likeness(old_slots, edited_slots), likeness(old_slots, slots))
                        )
                    held = None if guest else (part, doc, text, slots)
                columns = list(zip(*rows)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return in_order(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        run,
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )

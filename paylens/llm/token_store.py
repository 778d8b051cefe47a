"""Token ids on disk: one compressed frame per document, with a dictionary shared by all.

Short texts compress badly on their own. A dictionary trained on the id arrays
of some documents mends that, and every document can still be read alone.

A store is a folder with two Parquet tables:

* ``dictionary``: one row with the dictionary's bytes and their SHA-256;
* ``shards``: rows of up to SHARD_BYTES, in ascending order of (part, shard),
  which is that of doc_id. A shard holds the frames of its documents end to end,
  their ids, token counts and offsets in it, the number of tokens before it in
  its part, and the hash of the dictionary that its frames need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.ranges import doc_bounds, parts_of
from paylens.llm.sampling import sample_rows
from paylens.llm.text_arrays import slices
from paylens.llm.token_ids import load, spaced_encoder

SHARD_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_ROWS = 1000
SHARDS = (
    "part int, shard int, doc_ids array<long>, counts array<long>, offsets array<long>, "
    "tokens long, tokens_before long, dictionary string, frames binary"
)


def _width(vocabulary: str) -> str:
    """Number type of stored ids: two bytes where every id of the vocabulary fits."""
    return "<u2" if load(vocabulary).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


def _serial(ids: bytes, width: str) -> bytes:
    return np.frombuffer(ids, dtype="<u4").astype(width).tobytes()


def train_dictionary(docs: DataFrame, vocabulary: str, rows: int = SAMPLE_ROWS) -> bytes:
    """A zstandard dictionary from the id arrays of at most ``rows`` documents; empty if they are too few."""
    encoder, width = spaced_encoder(vocabulary), _width(vocabulary)
    samples = [
        _serial(encoder.encode((row.text or "").encode()), width)
        for row in sample_rows(docs, rows).select("text").toLocalIterator()
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text), add ``end_id`` and store it under ``path``.

    A null text counts as empty. doc_id must be a whole number and not null;
    repeated ids are stored as often as they occur, side by side.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, vocabulary)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary string, bytes binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )
    bounds = doc_bounds(docs)
    width = _width(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = spaced_encoder(vocabulary), _compressor(dictionary)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(t or b"") + end for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                docs_here = part.column("doc_id").cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(parts_of(docs_here, bounds), pa.int32()),
                        docs_here,
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array([compressor.compress(_serial(i, width)) for i in ids], pa.binary()),
                    ],
                    ["part", "doc_id", "n_tokens", "frame"],
                )

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = before = size = 0
        present, rows = None, []

        def row() -> pa.RecordBatch:
            ids, counts, frames = zip(*rows)
            values = (
                present, number, ids, counts, [0, *accumulate(map(len, frames))], sum(counts), before, digest, b"".join(frames)
            )
            names = [field.split()[0] for field in SHARDS.split(", ")]
            kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.int64(), pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for part, *entry in zip(*[batch.column(c).to_pylist() for c in ("part", "doc_id", "n_tokens", "frame")]):
                if rows and (part != present or size >= SHARD_BYTES):
                    yield row()
                    number, before = (number + 1, before + sum(n for _, n, _ in rows)) if part == present else (0, 0)
                    size, rows = 0, []
                present = part
                rows.append(entry)
                size += len(entry[2])
        if rows:
            yield row()

    frames = docs.select("doc_id", "text").mapInArrow(encode, "part int, doc_id long, n_tokens long, frame binary")
    sorted_frames = frames.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", "doc_id")
    sorted_frames.mapInArrow(shard, SHARDS).write.parquet(f"{path}/shards")


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: doc_id, start (tokens of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_ids``, only
    the shards that span one of them are read, and only their frames unpacked.
    """
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    entry = spark.read.parquet(f"{path}/dictionary").first()
    # One number per part of the store, of which there are as many as tasks wrote it.
    totals = {r.part: r.tokens for r in shards.groupBy("part").agg(F.sum("tokens").alias("tokens")).collect()}
    starts = dict(zip(sorted(totals), accumulate([0, *[totals[part] for part in sorted(totals)]])))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        spans = F.lit(False)
        for doc in wanted:
            spans = spans | F.lit(doc).between(F.get("doc_ids", F.lit(0)), F.element_at("doc_ids", -1))
        shards = shards.where(spans)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = bytes(entry.bytes)
        decompressor = _decompressor(dictionary)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != entry.dictionary:
                    raise ValueError(f"shard {row['part']}/{row['shard']} needs another dictionary")
                start = starts[row["part"]] + row["tokens_before"]
                found = []
                for i, (doc, count) in enumerate(zip(row["doc_ids"], row["counts"])):
                    if wanted is None or doc in wanted:
                        data = decompressor.decompress(row["frames"][row["offsets"][i] : row["offsets"][i + 1]])
                        width = "<u2" if len(data) == 2 * count else "<u4"
                        found.append((doc, start, count, np.frombuffer(data, width).astype("<u4").tobytes()))
                    start += count
                columns = list(zip(*found)) or [[]] * 4
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "n_tokens", "ids"]
                )

    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")

"""Exact similarity join of documents on their word n-grams.

Two texts are linked when their sets of n-grams have a Jaccard similarity of at
least a given share. No link is lost, and no two texts are compared without a
reason:

1. Texts with equal sets count as one set from here on.
2. All n-grams are counted, and each set is dealt by its rarest ones: as many as
   it could lack in a similar set, and one more. Similar sets meet in one of
   these at least. An n-gram that no other set has leads nowhere, so a text
   with enough words of its own is never looked at again, whatever lines or
   passages it shares with others.
3. Sets that meet, directly or through others, make a family. A family is
   compared in one place, where every set arrives once. Families too large for
   a task are cut into blocks, and each two blocks meet in one task.
4. Within a family, sets of similar size make a tile. The bits in which two
   bitmaps differ bound the overlap of the sets from above; pairs that pass are
   intersected. Sets already connected are not compared again, so that a task
   returns fewer links than it has sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.components import connect, discard, stored
from paylens.llm.text_arrays import Words, flat_text, mix, slices

WORDS, SHARE = 4, 85
# N-grams that one task counts, and n-grams in a block of a family.
BUCKET, BLOCK = 1 << 20, 1 << 22
LEAST_BUCKETS = 256
# N-grams are also counted in this many classes. A class that more than one set in FREQUENT uses, and more than
# COMMON sets, is common: its n-grams come last in the order of rarity and are not counted one by one.
CLASSES, FREQUENT, COMMON = 1 << 16, 50, 1000
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


def ngram_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of the distinct n-grams of each text, A-Z counted as a-z.

    A text with fewer words has one n-gram, the whole of it; one without words has none.
    """
    found = Words(*flat_text(column))
    hashes, first = found.hashes, found.first
    total = max(0, len(hashes) - words + 1)
    joined = np.zeros(total, np.uint64)
    for k in range(words):
        joined += hashes[k : k + total] * _STEPS[k]
    joined = mix(joined)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= words:
            yield np.unique(joined[begin : end - words + 1])
        elif end > begin:
            short = (hashes[begin:end] * _STEPS[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            yield mix(np.array([short]))
        else:
            yield joined[:0]


def set_id(grams: np.ndarray) -> int:
    """One 64-bit number for a set of n-grams."""
    both = grams.sum(dtype=np.uint64, keepdims=True) * _STEPS[0] + np.bitwise_xor.reduce(grams, keepdims=True)
    return int(mix(both + np.uint64(len(grams))).view(np.int64)[0])


@lru_cache(maxsize=8)
def bands(share: int) -> list[int]:
    """Smallest size of each band, up to 2 ** 40; sets of bands that are not neighbours are never similar."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // share + 1)
    return starts


def to_meet(size: int, share: int) -> int:
    """How many of its rarest n-grams a set must be dealt by to meet every similar set."""
    return size + share * size // -100 + 1


def bitmap(grams: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of n-grams, whether the set has an odd number of them."""
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def similar(size_a, size_b, common, share: int):
    """Whether ``common`` n-grams are enough for sets of these sizes."""
    return 100 * common >= share * (size_a + size_b - common)


def _scan(docs: DataFrame, words: int, rows, schema: str) -> DataFrame:
    """Applies ``rows``, from (doc_id, n-grams) pairs to Arrow arrays, to slices of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                pairs = zip(part.column("doc_id").to_pylist(), ngram_sets(part.column("text"), words))
                yield pa.RecordBatch.from_arrays(rows(pairs, seen), names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def measure_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Size and number of each document's set: (doc_id, n_shingles, set_id, classes); no set_id without words.

    Further rows, with ``classes`` alone, count the n-grams of each class over
    many sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        counts = np.zeros(CLASSES, np.int64)
        for part in (part for batch in batches for part in slices(batch)):
            sizes, numbers, fresh = [], [], [np.zeros(0, np.uint64)]
            for grams in ngram_sets(part.column("text"), words):
                sizes.append(len(grams))
                numbers.append(set_id(grams) if len(grams) else None)
                if len(grams) and numbers[-1] not in seen:
                    seen.add(numbers[-1])
                    fresh.append(grams)
            counts += np.bincount(_classes(np.concatenate(fresh)), minlength=CLASSES)
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64()), pa.nulls(len(sizes), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
        if seen:
            columns = [*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.array([counts.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_shingles", "set_id", "classes"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, classes binary")


def _classes(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(CLASSES - 1)).astype(np.int64)


def _common_classes(measured: DataFrame) -> np.ndarray:
    """Which classes of n-grams are common. The driver sees at most CLASSES numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for counts in batch.column("classes").to_pylist():
                total += np.frombuffer(counts, np.int64)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["class", "sets"])

    counted = measured.where(F.col("classes").isNotNull()).select("classes").mapInArrow(add, "class long, sets long")
    least = max(COMMON, measured.where(F.col("set_id").isNotNull()).count() // FREQUENT)
    common = np.zeros(CLASSES, bool)
    common[[row["class"] for row in counted.groupBy("class").agg(F.sum("sets").alias("sets")).where(F.col("sets") > least).collect()]] = True
    return common


# Columns of packed n-grams: hashes, the set of each, how many more than its countable n-grams the set is dealt by
# (negative for most), and in how many sets the n-gram is; 0 there stands for a common one by which the set is dealt.
_PACKED = "place int, grams binary, sets binary, spare binary, rarity binary"
_KINDS = (np.uint64, np.int64, np.int64, np.int64)


def _pack(place: np.ndarray, columns: tuple[np.ndarray, ...]) -> list[pa.Array]:
    """One row for each place, with the values of all columns that belong there."""
    order = np.argsort(place, kind="stable")
    place = place[order]
    cuts = np.flatnonzero(np.diff(place, prepend=-1))
    ends = np.append(cuts[1:], len(place))
    packed = [[values[a:b].tobytes() for a, b in zip(cuts, ends)] for values in (c[order] for c in columns)]
    return [pa.array(place[cuts], pa.int32()), *(pa.array(p, pa.binary()) for p in packed)]


def _unpack(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(i + 1).to_pylist()), kind) for i, kind in enumerate(_KINDS)]


def _meetings(docs: DataFrame, measured: DataFrame, words: int, share: int) -> DataFrame:
    """The n-grams by which each set is dealt, without those that no other set has: (gram, set_id)."""
    shared = docs.sparkSession.sparkContext.broadcast(_common_classes(measured))
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    places = max(LEAST_BUCKETS, total // BUCKET + 1)

    def deal(pairs, seen: set[int]) -> list[pa.Array]:
        parts = [[np.zeros(0, kind)] for kind in (np.int64, *_KINDS)]
        for _, grams in pairs:
            if not len(grams) or (number := set_id(grams)) in seen:
                continue
            seen.add(number)
            common = shared.value[_classes(grams)]
            counted = grams[~common]
            spare = to_meet(len(grams), share) - len(counted)
            last = grams[common][: max(0, spare)]
            both = np.concatenate([counted, last])
            # Common n-grams are spread by their sets, others meet their like.
            place = np.concatenate([(counted >> np.uint64(20)) % np.uint64(places), np.full(len(last), number % places, np.uint64)])
            columns = place.astype(np.int64), both, np.full(len(both), number), np.full(len(both), spare), np.repeat([1, 0], [len(counted), len(last)])
            for part, column in zip(parts, columns):
                part.append(column)
        place, *columns = (np.concatenate(part) for part in parts)
        return _pack(place, columns)

    def count(table: pa.Table) -> pa.Table:
        grams, sets, spare, rarity = _unpack(table)
        order = np.lexsort((sets, grams))
        grams, sets, spare, rarity = grams[order], sets[order], spare[order], rarity[order]
        once = np.ones(len(grams), bool)
        once[1:] = (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])
        grams, sets, spare, rarity = grams[once], sets[once], spare[once], rarity[once]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        rarity = rarity * np.repeat(np.diff(np.append(first, len(grams))), np.diff(np.append(first, len(grams))))
        kept = rarity != 1
        return pa.table(_pack(sets[kept] % places, (grams[kept], sets[kept], spare[kept], rarity[kept])), names)

    def choose(table: pa.Table) -> pa.Table:
        grams, sets, spare, rarity = _unpack(table)
        order = np.lexsort((grams, rarity, sets, rarity == 0))
        grams, sets, spare, rarity = grams[order], sets[order], spare[order], rarity[order]
        first = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]]))
        size = np.diff(np.append(first, len(sets)))
        rank = np.arange(len(sets)) - np.repeat(first, size)
        # The n-grams that only this set has come first, and fill as many places as they are.
        dealt = (rarity == 0) | (rank < spare + np.repeat(size, size))
        return pa.table({"gram": grams[dealt].view(np.int64), "set_id": sets[dealt]})

    names = [field.split()[0] for field in _PACKED.split(", ")]
    dealt = _scan(docs, words, deal, _PACKED)
    counted = dealt.groupBy("place").applyInArrow(count, _PACKED)
    return counted.groupBy("place").applyInArrow(choose, "gram long, set_id long")


def _sets_in(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """N-grams of the sets in ``wanted``: (set_id, size, grams).

    The text is read again, which is cheaper than keeping the n-grams of all
    documents. A bit field of at most 8 MB says which sets are worth sending;
    those that it lets through by mistake are never asked for.
    """
    count = wanted.count()
    places = 1 << min(26, max(10, (16 * count).bit_length()))
    place = F.col("set_id").bitwiseAND(F.lit(places - 1).cast("long"))
    taken = wanted.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(set_id & 63 as int))")).alias("bits")
    )
    field = np.zeros(places // 64, dtype=np.int64)
    for row in taken.toLocalIterator():
        field[row.word] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def rows(pairs, seen: set[int]) -> list[pa.Array]:
        found = []
        for _, grams in pairs:
            if len(grams):
                number = set_id(grams)
                at = number & (places - 1)
                if int(shared.value[at >> 6]) >> (at & 63) & 1 and number not in seen:
                    seen.add(number)
                    found.append((number, len(grams), grams.tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        return [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 3, kinds)]

    return _scan(docs, words, rows, "set_id long, size long, grams binary").dropDuplicates(["set_id"])


def links_between(sets: list[np.ndarray], first: np.ndarray, share: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of a family, each joining two groups that had none: pairs of places.

    ``first`` and its complement are the two blocks that meet: only pairs across
    them are compared, or all pairs if one of them is empty.
    """
    size = np.array([len(grams) for grams in sets])
    starts, group = bands(share), np.arange(len(sets))
    across = first.any() and not first.all()
    band = np.array([bisect_right(starts, n) for n in size.tolist()])
    for low in np.unique(band).tolist():
        tile = np.flatnonzero((band == low) | (band == low + 1))
        tile = tile[np.argsort(size[tile], kind="stable")]
        if len(tile) < 2 or (group[tile] == group[tile[0]]).all():
            continue
        # Eight classes for each n-gram leave little room between the bound and the true overlap.
        bits = np.stack([bitmap(sets[i], max(64, 1 << int(8 * size[tile[-1]] - 1).bit_length())) for i in tile.tolist()])
        for place in range(np.count_nonzero(band[tile] == low)):
            one, others = tile[place], np.arange(place + 1, len(tile))
            others = others[group[tile[others]] != group[one]]
            if across:
                others = others[first[tile[others]] != first[one]]
            others = others[100 * size[one] >= share * size[tile[others]]]
            if not len(others):
                continue
            total = size[one] + size[tile[others]]
            apart = np.bitwise_count(bits[place] ^ bits[others]).sum(axis=1, dtype=np.int64)
            for other in tile[others[similar(total, 0, (total - apart) // 2, share)]].tolist():
                if group[other] != group[one]:
                    joined = np.sort(np.concatenate([sets[one], sets[other]]), kind="stable")
                    if similar(size[one], size[other], int((joined[1:] == joined[:-1]).sum()), share):
                        group[group == group[other]] = group[one]
                        yield int(one), other


def _compare(families: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Links (a, b) between the sets of each family (node, root)."""
    members = families.select("node", "root").union(families.select("root", "root")).distinct()
    placed = members.join(sets, members["node"] == sets["set_id"]).select("root", "set_id", "size", "grams")
    counts = placed.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    squares = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("row"), F.greatest(own, other).alias("column"), own.alias("own")),
    )
    dealt = placed.join(counts, "root").select("root", "set_id", "grams", F.inline(squares))
    key = ("root", "row", "column")

    def links(held: list[tuple]) -> list[tuple[int, int]]:
        if len(held) < 2:
            return []
        found = links_between([np.frombuffer(r[4], np.uint64) for r in held], np.array([r[5] == r[1] for r in held]), share)
        return [(held[a][3], held[b][3]) for a, b in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for part in (part for batch in batches for part in slices(batch, "grams")):
            found = []
            for row in zip(*[column.to_pylist() for column in part.columns]):
                if held and held[0][:3] != row[:3]:
                    found += links(held)
                    held = []
                held.append(row)
            yield pairs(found)
        yield pairs(links(held))

    def pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[], []])], ["a", "b"])

    together = dealt.select(*key, "set_id", "grams", "own").repartition(*key).sortWithinPartitions(*key)
    return together.mapInArrow(run, "a long, b long")


def join(docs: DataFrame, share: int = SHARE, words: int = WORDS) -> DataFrame:
    """Groups of linked documents: (doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    Two documents are linked when 100 * common >= share * all distinct
    n-grams of ``words`` words of both. component_id is the smallest doc_id that links
    lead to, itself included. Texts that are null or have no words are linked
    with nothing.
    """
    measured = stored(measure_sets(docs, words), "sets")
    meetings = stored(_meetings(docs, measured, words, share), "meetings")
    leaders = meetings.groupBy("gram").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a != last")
    families = connect(meetings.join(leaders, "gram").where("a != set_id").select("a", F.col("set_id").alias("b")))
    discard(meetings)
    wanted = families.select(F.col("node").alias("set_id")).union(families.select("root")).distinct()
    sets = stored(_sets_in(docs, wanted, words), "grams")
    groups = connect(_compare(families, sets, share))
    discard(sets)
    rows = measured.where(F.col("classes").isNull())
    classes = rows.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
    rooted = classes.join(groups, classes["set_id"] == groups["node"], "left").select(
        "set_id", "first_doc", F.coalesce("root", "set_id").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    places = rooted.join(smallest, "root").select("set_id", "component_id")
    return rows.join(places, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

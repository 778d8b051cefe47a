"""Hard negatives for contrastive training: rows of other labels that score almost as high as a true match.

For each anchor the best rows of its own label are its positives. A hard
negative of a positive has another label and a score in a given span below the
positive's: too low teaches nothing, too high is likely a wrong label.

All rows are dealt into blocks by the hash of their id, and the anchors go to
every block. A block is a cover tree that skips what cannot matter. Blocks and
shares of anchors have bounded sizes, so no task grows with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.components import stored
from paylens.llm.cover_tree import CoverTree

# Rows of one tree, and anchors that one task looks up in it.
BLOCK_ROWS, BLOCK_ANCHORS = 16384, 4096
_FAR = 1 << 62


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``table`` (vec_id, label, embedding) with vectors of whole numbers, floor(scale * x).

    Rows with a null id, label or vector, or with any component that is null
    or not finite, are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    usable = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of numbers, shorter ones filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy().astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _once(table: pa.Table, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, labels and vectors; of rows with the same id only the smallest."""
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) > 0]
    return ids[order], labels[order], vectors[order]


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, same: bool, count: int) -> DataFrame:
    """The ``count`` best rows of every block for each span of each anchor: (anchor_id, span, vec_id, score).

    ``anchors`` has (vec_id, label, vector, low, high), the last two as arrays
    with one entry for each span of scores.
    """
    shares = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    deal = F.xxhash64("vec_id")
    candidates = rows.select(
        "*", F.pmod(deal, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    )
    asked = anchors.select(
        "*", F.pmod(deal, F.lit(shares)).cast("int").alias("share"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )

    def look_up(block: pa.Table, queries: pa.Table) -> pa.Table:
        width = max((pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0 for t in (block, queries)), default=0)
        tree = CoverTree(*_once(block, _matrix(block.column("vector"), width)))
        own = queries.column("vec_id").to_numpy()
        spans = max((len(v) for v in queries.column("low").to_pylist()), default=0)
        # Anchors with fewer spans than others have empty ones at the end: from 1 up to 0.
        low, high = (_matrix(queries.column(c), spans) for c in ("low", "high"))
        low[np.arange(spans) >= pc.list_value_length(queries.column("low")).to_numpy()[:, None]] = 1
        query, span, ids, scores = tree.largest(
            _matrix(queries.column("vector"), width), own, queries.column("label").to_numpy(), same, low, high, count
        )
        return pa.table({"anchor_id": own[query], "span": span, "vec_id": ids, "score": scores.astype(np.int64)})

    schema = "anchor_id long, span long, vec_id long, score long"
    key = ("block", "share")
    return candidates.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(look_up, schema)


def _share(score: Column, per_cent: int, up: bool) -> Column:
    """``per_cent`` of a score as a whole number, rounded up or down."""
    product = score.cast("decimal(38,0)") * per_cent
    rest = F.pmod(product, F.lit(100))
    rounded = (product - rest + F.when((rest > 0) & F.lit(up), 100).otherwise(0)) / 100
    return rounded.cast("long")


def _first(found: DataFrame, count: int) -> DataFrame:
    """``found`` with ``rank``: the first ``count`` rows of each span over all blocks, ties by smaller id."""
    order = Window.partitionBy("anchor_id", "span").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives of the rows of ``table`` (vec_id, label, embedding) for which ``is_anchor`` holds.

    A score is the inner product of two vectors of whole numbers, floor(scale *
    x). The first ``positives`` other rows of an anchor's label are its
    positives. For each of them, the first ``negatives`` rows of other labels
    are returned that score between ``low`` and ``high`` per cent of what the
    positive scores: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score). Higher scores come first, then smaller
    ids.

    Rows with a null id or label, or without a usable vector, take no part; of
    rows with the same id the smallest does. Vectors of different lengths are
    compared over the shorter one. Anchors without positives, and positives
    without negatives, have no rows. Scores must fit a long.
    """
    rows = stored(whole_vectors(table, scale), "vectors")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    smallest = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(smallest.select("vec_id", "row.*"), "anchors")
    wide = anchors.select("*", F.array(F.lit(-_FAR)).alias("low"), F.array(F.lit(_FAR)).alias("high"))
    best = _first(_search(rows, wide, blocks, True, positives), positives)
    score = F.col("score")
    spans = stored(
        best.groupBy("anchor_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), score))).alias("matches"))
        .select("anchor_id", "matches"),
        "positives",
    )
    asked = anchors.join(spans, anchors["vec_id"] == spans["anchor_id"]).select(
        "vec_id",
        "label",
        "vector",
        F.transform("matches", lambda m: _share(m["score"], low, up=True)).alias("low"),
        F.transform("matches", lambda m: _share(m["score"], high, up=False)).alias("high"),
    )
    found = _first(_search(rows, asked, blocks, False, negatives), negatives)
    match = F.get("matches", F.col("span").cast("int"))
    return found.join(spans, "anchor_id").select(
        "anchor_id",
        match["positive_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        match["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )

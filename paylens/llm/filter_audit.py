"""How five document filters interact: what each one removes in every order of applying them.

Every document is judged by all filters once. Documents of one source that
fail the same filters make a cell, and cells are all that is counted further:
a recursive query extends prefixes of filter letters with each unused letter,
meets them with the cells' masks and carries the filters applied so far. Each
level of the recursion thereby says what happens to every mask at that step.
The recursion sees masks, not sources, so its size is the same for any corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.components import stored
from paylens.operators.lines import evaluate_once

SPACES = r"[\x20\x09-\x0D]+"
LETTERS = "ABCDE"
# The bit of the filter that depends on other documents.
COPY_BIT = 1 << LETTERS.index("E")

# One row per prefix of an order and mask: the step's filter, and the filters applied before it.
STEPS_SQL = """
WITH RECURSIVE prefixes(prefix, step, bit, before, mask) AS (
  SELECT '', 0, 0, 0, mask FROM {masks}
  UNION ALL
  SELECT concat(prefix, letter), step + 1, shiftleft(1, ascii(letter) - ascii('A')), before | bit, mask
  FROM (
    SELECT *, explode(filter(split('A,B,C,D,E', ','), x -> NOT contains(prefix, x))) AS letter FROM prefixes
  )
)
SELECT prefix, step, bit, mask,
  mask & (before | bit) = 0 AS kept,
  mask & before = 0 AND mask & bit <> 0 AS removed,
  mask & before <> 0 AND mask & bit <> 0 AS redundant,
  mask = bit AS alone
FROM prefixes WHERE step > 0
"""


def failures(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails, given its words."""
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    tests = [
        count < 50,
        100 * distinct < 65 * count,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    bits = [F.when(test, F.lit(1 << place)).otherwise(F.lit(0)) for place, test in enumerate(tests)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and failed filters: (part, mask, documents, good, toxic).

    A document fails E when a smaller doc_id has the same text. Rows are not
    compared with one another: each text names its first document, which takes
    one row per text and task through the shuffle however many copies there
    are, and all others are copies. Equal rows with one doc_id are no copies of
    each other; of rows that share id and text but not source or labels, one is
    taken as the first. Rows without an id come after all others.
    """
    text = F.coalesce("text", F.lit(""))
    split = evaluate_once(
        docs.select("doc_id", "source", text.alias("text")),
        ("doc_id", "source", "text"),
        {"words": F.array_remove(F.split("text", SPACES), "")},
    )
    judged = split.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.sha2("text", 256).alias("content"),
        failures(F.col("text"), F.col("words")).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    cell = ("part", "mask", "good", "toxic")
    rows = stored(
        judged.join(marks, "doc_id", "left")
        .select("doc_id", "content", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
        .groupBy("doc_id", "content", *cell)
        .agg(F.count("*").alias("documents")),
        "judged",
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *cell, "documents")
    first = rows.groupBy("content").agg(F.min(order).alias("first")).select("first.*")
    copies = F.col("mask").bitwiseOR(F.lit(COPY_BIT)).alias("mask")
    signed = rows.select("part", copies, "good", "toxic", "documents").union(
        first.select("part", copies, "good", "toxic", -F.col("documents"))
    ).union(first.select(*cell, "documents"))

    def count(where: Column) -> Column:
        return F.sum(F.when(where, F.col("documents")).otherwise(F.lit(0)))

    return signed.groupBy("part", "mask").agg(
        F.sum("documents").alias("documents"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic")
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for each source of ``docs`` (doc_id, text, source).

    Columns: part (the source; null counts as an empty one), filter_order, step
    (its filter is that letter), kept, removed, redundant (fails, but was
    removed earlier), unique_fails (fails this filter only), good_lost and
    toxic_lost (removed here, by ``labels`` (doc_id, quality, toxic)), and
    shapley (removed by this filter over all orders together). Null texts are
    empty; a document with several labels has the largest; without documents
    there are no rows.
    """
    spark = docs.sparkSession
    found = stored(cells(docs, labels), "cells")
    steps = spark.sql(STEPS_SQL, masks=spark.range(1 << len(LETTERS)).select(F.col("id").cast("int").alias("mask")))
    steps = stored(steps, "steps")

    def count(where: str, what: str = "documents") -> Column:
        return F.sum(F.when(F.col(where), F.col(what)).otherwise(F.lit(0)))

    measured = (
        found.join(steps, "mask")
        .groupBy("part", "prefix", "step")
        .agg(
            count("kept").alias("kept"),
            count("removed").alias("removed"),
            count("redundant").alias("redundant"),
            count("alone").alias("unique_fails"),
            count("removed", "good").alias("good_lost"),
            count("removed", "toxic").alias("toxic_lost"),
        )
    )
    orders = steps.where(F.col("step") == len(LETTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    places = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
    prefixes = places.withColumn("prefix", F.expr("left(filter_order, step)"))
    same_filter = Window.partitionBy("part", F.expr("substr(filter_order, step, 1)"))
    return measured.join(prefixes, ["prefix", "step"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(same_filter).alias("shapley"),
    )

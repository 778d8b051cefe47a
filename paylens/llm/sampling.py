"""Bounded samples of documents, for fitting models and dictionaries on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(docs: DataFrame, rows: int, within: Column | None = None) -> DataFrame:
    """At most ``rows`` documents, or as many for each value of ``within``, as a fixed pseudo-random choice.

    Documents are chosen by the hash of doc_id, first on the ids alone, so that
    texts are read but never sorted. The driver sees ``rows`` ids per value.
    Repeated ids count once; rows without an id are never chosen.
    """
    keys = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", (F.lit(0) if within is None else within).alias("value"), F.xxhash64("doc_id").alias("draw")
    )
    if within is None:
        chosen = keys.distinct().orderBy("draw", "doc_id").limit(rows)
    else:
        order = Window.partitionBy("value").orderBy("draw", "doc_id")
        chosen = keys.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
    ids = sorted({row.doc_id for row in chosen.select("doc_id").collect()})
    return docs.where(F.col("doc_id").isin(ids)).dropDuplicates(["doc_id"])

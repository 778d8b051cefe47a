"""Reading exported CSV files as numbered lines.

Files are read as splittable text, so one large export is still spread over
many tasks. Each line keeps its file and its 1-based line number: tasks read
a file split from start to end in order, so a line's position inside its split
plus the number of lines in the file's earlier splits gives its line number.
The per-split counts form a table with one row per split, far smaller than the
data; the join back lets adaptive execution broadcast it when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as (line_id, file_name, line_no, line).

    ``line_id`` is unique within one read; ``line_no`` counts from 1 in each file.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    # Both uses of ``raw`` below rescan the same splits in the same order, so the
    # ids agree without caching the scan.
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("line_id").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = raw.join(splits.select("file_name", "_block", "_first", "_before"), ["file_name", "_block"])
    return numbered.select(
        "line_id",
        "file_name",
        (F.col("_before") + (F.col("line_id") - F.col("_first")) + 1).cast("int").alias("line_no"),
        "line",
    )

"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import scratch_folder


# Folders of the tables that ``stored`` has written in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that no step after it repeats its work."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[found] = path
    return found


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned. Nothing may read it afterwards."""
    path = _FOLDERS.pop(table, None)
    if path is not None:
        spark = table.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def connect(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected to: (node, root).

    Each round hangs the larger neighbours of every node, and then the smaller
    ones, onto its smallest neighbour, until each component is a star. That
    takes a few rounds even for long chains. A node in most of the links is met
    by partial sums and joins that Spark can split, never by one list.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before, last = None, None
    while True:
        edges = stored(edges, "edges")
        if last is not None:
            discard(last)
        last = edges
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where("root > node").join(nearest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.union(smallest.select("node", "least")).where("node != root").distinct()

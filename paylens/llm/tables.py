"""Tables of documents, labels, web pages and embeddings, kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table: documents, labels, pages or embeddings."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

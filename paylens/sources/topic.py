"""The payments topic: a Kafka subscription, or captured messages kept as files.

Both readers yield the same columns (``schema.MESSAGES``), so the stream job
does not care which one feeds it. The file form is what runs where no broker
is reachable; the Kafka form needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schema
from paylens.sources.tables import path_exists

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic; read positions are kept by the query checkpoint.

    ``max_offsets_per_trigger`` bounds a micro-batch (and so the largest
    per-window list), ``min_partitions`` splits busy topic partitions over more
    tasks so parsing is not limited to one core per topic partition. The
    broker timestamp becomes a zone-less UTC wall-clock time, so windows do not
    shift with the session time zone.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.expr(f"{_EPOCH_NTZ} + make_dt_interval(0, 0, 0, unix_micros(timestamp) / 1000000)").alias(
            "timestamp"
        ),
        "timestampType",
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def stream_parquet(spark: SparkSession, path: str, ddl, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a folder, or those of a single file.

    A file stream source only accepts folders and patterns, so a single file is
    given as a pattern matching exactly that name.
    """
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream captured topic messages from Parquet files with Kafka's columns."""
    return stream_parquet(spark, path, schema.MESSAGES, max_files_per_trigger)


def write_topic(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, value) rows to Kafka, one keyless message per row."""
    (
        messages.select("topic", F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


_KEPT = "window_start timestamp_ntz, position long, value string, topic string, batch_id long"


def write_topic_files(messages: DataFrame, path: str) -> None:
    """Keep published messages as Parquet files, by topic and batch; a batch sent again replaces its own."""
    (
        messages.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_id")
        .parquet(path)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """(window_start, topic, position, value) of the messages that ``write_topic_files`` keeps.

    A window that was published again counts as last published.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], _KEPT).select("window_start", "topic", "position", "value")
    kept = spark.read.schema(_KEPT).parquet(path)
    last = kept.groupBy("topic", "window_start").agg(F.max("batch_id").alias("batch_id"))
    return kept.join(last, ["topic", "window_start", "batch_id"], "left_semi").select("window_start", "topic", "position", "value")

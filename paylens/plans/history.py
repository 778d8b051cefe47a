"""One history of payments from export files and the topic, in which every payment stands once.

The same payment may arrive in several files, several times in the topic, and
in both. Each arrival is kept as a delivery, known by its place: file and line,
or topic partition and offset. Payments are what equal deliveries have in
common.

Deliveries lie in buckets by the hash of the payment, and are only ever added.
The history of a bucket is written anew when it does not account for all
deliveries of that bucket. That also mends what a run left undone that stopped
between the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.lines import parse_lines, quarantine_lines, to_typed_record
from paylens.plans.batch import BATCH_JOB_SQL
from paylens.session import scratch_folder
from paylens.sources.ledger import missing_from
from paylens.sources.tables import path_exists, read_lines, read_messages
from paylens.streaming.parse import parse_messages
from paylens.streaming.queries import STREAM_JOB_SQL

BUCKETS = 32
PAYMENT = ("ts", "customer", "amount", "description", "card_type", "account", "location")
_LOCATION = "struct<latitude:double,longitude:double,city:string,country:string>"
_FIELDS = (
    "ts timestamp_ntz, customer string, amount double, description string, category string, card_type string, "
    f"account long, location {_LOCATION}"
)
# ``source`` is a file, or a topic and partition; ``place`` the line or offset in it.
DELIVERY = f"{_FIELDS}, exported boolean, source string, place long, bucket int"
HISTORY = f"{_FIELDS}, exported long, streamed long, bucket int"
INVALID_LINE = "line_id long, file_name string, line_no int, line string, reason string"
INVALID_MESSAGE = "topic string, partition int, offset long, timestamp timestamp_ntz, value_text string, reason string"


def _stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ddl)


def _add_new(rows: DataFrame, path: str, ddl: str, key: Sequence[str], by: Sequence[str] = ()) -> None:
    """Append the rows whose key is not stored yet."""
    known = _stored(rows.sparkSession, path, ddl)
    missing_from(rows, known, [*by, *key]).write.mode("append").partitionBy(*by).parquet(path)


def _deliveries(records: DataFrame, exported: bool, source: Column, place: Column) -> DataFrame:
    """Typed records as deliveries; -0 becomes 0, so that equal payments share a bucket."""
    at = F.col("location")
    same = {
        "amount": F.col("amount") + F.lit(0.0),
        "location": F.struct(
            (at["latitude"] + F.lit(0.0)).alias("latitude"),
            (at["longitude"] + F.lit(0.0)).alias("longitude"),
            at["city"].alias("city"),
            at["country"].alias("country"),
        ),
    }
    return records.withColumns(same).select(
        *PAYMENT,
        "category",
        F.lit(exported).alias("exported"),
        source.alias("source"),
        place.cast("long").alias("place"),
        F.pmod(F.xxhash64(*PAYMENT), F.lit(BUCKETS)).cast("int").alias("bucket"),
    )


def add_lines(lines: DataFrame, store: str) -> None:
    """Add the deliveries of export lines (line_id, file_name, line_no, line), and set invalid lines aside."""
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = to_typed_record(parsed.where("valid"), keep=("file_name", "line_no"))
        _add_new(_deliveries(records, True, F.col("file_name"), F.col("line_no")), f"{store}/deliveries", DELIVERY, ("exported", "source", "place"), ("bucket",))
        _add_new(quarantine_lines(parsed), f"{store}/invalid_lines", INVALID_LINE, ("file_name", "line_no"))
    finally:
        parsed.unpersist()


def add_messages(messages: DataFrame, store: str) -> None:
    """Add the deliveries of topic messages (Kafka's columns), and set invalid messages aside."""
    parsed = parse_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = to_typed_record(parsed.where("valid"), keep=("topic", "partition", "offset"))
        source = F.concat_ws("/", "topic", F.col("partition").cast("string"))
        _add_new(_deliveries(records, False, source, F.col("offset")), f"{store}/deliveries", DELIVERY, ("exported", "source", "place"), ("bucket",))
        invalid = parsed.where(~F.col("valid")).select("topic", "partition", "offset", "timestamp", "value_text", "reason")
        _add_new(invalid, f"{store}/invalid_messages", INVALID_MESSAGE, ("topic", "partition", "offset"))
    finally:
        parsed.unpersist()


def refresh_history(spark: SparkSession, store: str) -> None:
    """Write the history of every bucket anew that does not account for all its deliveries."""
    deliveries = _stored(spark, f"{store}/deliveries", DELIVERY)
    history = _stored(spark, f"{store}/history", HISTORY)
    arrived = deliveries.groupBy("bucket").agg(F.count("*").alias("arrived"))
    counted = history.groupBy("bucket").agg(F.sum(F.col("exported") + F.col("streamed")).alias("counted"))
    stale = arrived.join(counted, "bucket", "left").where(~F.col("arrived").eqNullSafe(F.col("counted")))
    buckets = [row.bucket for row in stale.select("bucket").collect()]
    if not buckets:
        return
    payments = deliveries.where(F.col("bucket").isin(buckets)).groupBy("bucket", *PAYMENT).agg(
        F.first("category").alias("category"),
        F.count_if("exported").alias("exported"),
        F.count_if(~F.col("exported")).alias("streamed"),
    )
    payments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{store}/history")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Every payment once, with how often it was exported and streamed."""
    return _stored(spark, f"{store}/history", HISTORY).select(
        "ts", "customer", "amount", "description", "category", "card_type", "account", "location", "exported", "streamed"
    )


def payment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payment history of all exported lines and all messages of the topic."""
    store = f"{scratch_folder(spark, 'history')}/store"
    add_lines(read_lines(spark, tables_dir), store)
    add_messages(read_messages(spark, tables_dir), store)
    refresh_history(spark, store)
    return read_history(spark, store)


# --- The history stated in SQL over ``txn_lines`` and ``txn_messages`` views, to check the job. ---
_SAME = (
    "ts, customer, amount + 0.0 AS amount, description, category, card_type, account, struct_pack("
    "latitude := location.latitude + 0.0, longitude := location.longitude + 0.0, city := location.city, "
    "country := location.country) AS location"
)
PAYMENT_HISTORY_SQL = (
    f"WITH both_ways AS (SELECT {_SAME}, 1 AS exported, 0 AS streamed FROM ({BATCH_JOB_SQL}) "
    f"UNION ALL SELECT {_SAME}, 0 AS exported, 1 AS streamed FROM ({STREAM_JOB_SQL})) "
    "SELECT ts, customer, amount, description, category, card_type, account, location, "
    "CAST(sum(exported) AS BIGINT) AS exported, CAST(sum(streamed) AS BIGINT) AS streamed FROM both_ways GROUP BY ALL"
)

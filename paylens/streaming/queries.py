"""Stream queries over a captured payments topic, each taking (spark, tables_dir).

Each runs the stream job (or a step of it) over ``txn_messages.parquet`` as a
file stream until the captured topic is consumed, then returns what the job
wrote: the union of every window's results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import metrics
from paylens.plans.lines import split_fields_sql, typed_fields_sql
from paylens.session import scratch_folder
from paylens.sources.tables import messages_path, path_exists
from paylens.sources.topic import read_published, read_topic_files, write_topic_files
from paylens.streaming import job
from paylens.streaming.parse import decode_messages, message_transaction_id, window_start

_LOCATION = "struct<latitude:double,longitude:double,city:string,country:string>"
_TX_DDL = (
    "window_start timestamp_ntz, transaction_id bigint, ts timestamp_ntz, customer string, amount double, "
    f"description string, category string, card_type string, account bigint, location {_LOCATION}"
)
OUTPUT_DDL = {
    "transactions_by_city": "window_start timestamp_ntz, city string, transactions bigint",
    "large_payments_by_customer": "window_start timestamp_ntz, customer string, large_payments bigint",
    "customer_activity_by_city": "window_start timestamp_ntz, city string, customer string, transactions bigint",
    "leisure_transactions": _TX_DDL,
    "period_history_by_customer": (
        "window_start timestamp_ntz, customer string, transactions array<struct<transaction_id:bigint, "
        "ts:timestamp_ntz, amount:double, description:string, category:string, card_type:string, "
        "account:bigint, city:string>>"
    ),
    "top_customers": "window_start timestamp_ntz, total_spent double, customer string",
    "card_spend_by_city": "window_start timestamp_ntz, city string, card_type string, total_spent double",
}
_QUARANTINE_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp_ntz, value_text string, reason string"
)


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A job output that is never rewritten, by its schema; empty if it never received a row."""
    empty = spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def run_to_end(
    spark: SparkSession,
    tables_dir: str,
    metric_names: Sequence[str] = job.ALL_METRICS,
    message_format: str = "json",
    preview_rows: int = 0,
    publish: Callable[[DataFrame], None] | None = None,
) -> job.StreamLayout:
    """Run the stream job over the captured topic until it is consumed."""
    root = scratch_folder(spark, "stream-job")
    stream = read_topic_files(spark, messages_path(tables_dir))
    query = job.run_stream(
        stream,
        f"{root}/out",
        f"{root}/checkpoint",
        metric_names=metric_names,
        message_format=message_format,
        trigger={"availableNow": True},
        preview_rows=preview_rows,
        publish=publish,
    )
    query.awaitTermination()
    return job.StreamLayout(f"{root}/out")


def stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stream job; returns the typed transactions of every window."""
    layout = run_to_end(spark, tables_dir, preview_rows=10)
    return _read(spark, layout.transactions, _TX_DDL)


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that could not become transactions, with their topic position."""
    layout = run_to_end(spark, tables_dir, metric_names=())
    return _read(spark, layout.quarantine, _QUARANTINE_DDL)


def stream_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages per 5-second window and first reason, to watch the quality of the feed."""
    first = F.regexp_extract("reason", r"bad (\w+)", 1)
    return (
        quarantine_invalid_messages(spark, tables_dir)
        .groupBy(
            window_start(F.col("timestamp")).alias("window_start"),
            F.when(F.col("value_text").isNull(), F.lit("value")).otherwise(first).alias("reason"),
        )
        .agg(F.count("*").alias("messages"))
    )


def _metric_query(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        layout = run_to_end(spark, tables_dir, metric_names=[name])
        return job.read_results(spark, layout, name, OUTPUT_DDL[name])

    run.__name__ = f"stream_{name}"
    return run


stream_transactions_by_city = _metric_query("transactions_by_city")
stream_transactions_by_city.__doc__ = "Per 5-second window: transactions per city."
stream_large_payments_by_customer = _metric_query("large_payments_by_customer")
stream_large_payments_by_customer.__doc__ = "Per 5-second window: payments above 500 per customer."
stream_customer_activity_by_city = _metric_query("customer_activity_by_city")
stream_customer_activity_by_city.__doc__ = "Per 5-second window: transactions per (city, customer)."
stream_leisure_transactions = _metric_query("leisure_transactions")
stream_leisure_transactions.__doc__ = "Every leisure transaction of the topic, tagged with its window."
stream_period_history_by_customer = _metric_query("period_history_by_customer")
stream_period_history_by_customer.__doc__ = "Per window: each customer's records strictly inside the period."
stream_card_spend_by_city = _metric_query("card_spend_by_city")
stream_card_spend_by_city.__doc__ = "Per 5-second window: exact spend per (city, card type)."


def stream_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second window: exact spend per customer, highest first within each window."""
    layout = run_to_end(spark, tables_dir, metric_names=["top_customers"])
    result = job.read_results(spark, layout, "top_customers", OUTPUT_DDL["top_customers"])
    return result.orderBy(*metrics.spend_order(job.BY))


def encode_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every per-window metric row of the seven metrics as one JSON message for its topic."""
    layout = run_to_end(spark, tables_dir, message_format="json")
    return job.read_messages(spark, layout)


def encode_tuple_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of five per-window metrics as tuple-text messages for their topics."""
    layout = run_to_end(spark, tables_dir, metric_names=job.TUPLE_METRICS, message_format="tuple")
    return job.read_messages(spark, layout)


def publish_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that the seven output topics hold at the end, with its position in its window.

    Counts and totals are sent as tuple text, whole records as JSON. Customers
    are sent by total spend, highest first.
    """
    topics = scratch_folder(spark, "published-topics")
    run_to_end(spark, tables_dir, message_format="tuple", publish=lambda messages: write_topic_files(messages, f"{topics}/kept"))
    return read_published(spark, f"{topics}/kept")


def _drain(spark: SparkSession, tables_dir: str, project, purpose: str) -> DataFrame:
    """Stream the captured topic through ``project`` into files, checkpointing read positions."""
    root = scratch_folder(spark, purpose)
    stream = project(read_topic_files(spark, messages_path(tables_dir)))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/out")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def read_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic as text with its position; nulls, headers and retries kept."""
    out = _drain(spark, tables_dir, decode_messages, "topic-messages")
    return out.select("topic", "partition", "offset", "timestamp", "value_text")


def stream_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """partition * 2^48 + offset for every message: unique in the topic, stable on replay."""

    def ids(messages: DataFrame) -> DataFrame:
        return messages.select("partition", "offset", message_transaction_id().alias("transaction_id"))

    out = _drain(spark, tables_dir, ids, "transaction-ids")
    return out.select("partition", "offset", "transaction_id")


# --- The stream results stated in SQL over a ``txn_messages`` view, to check the job. ---
# Windows are independent of how micro-batches fall, so the union over windows is
# a plain grouping of all valid messages by their window.

_MESSAGE_TX = (
    "WITH m AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", decode(value) AS line FROM txn_messages), "
    f"sp AS ({split_fields_sql('m')}), "
    + typed_fields_sql("sp", 'topic, "partition", "offset", "timestamp", line')
    + ", tx AS (SELECT make_timestamp(CAST(floor(epoch_us(\"timestamp\") / 5000000) * 5000000 AS BIGINT)) "
    "AS window_start, (CAST(\"partition\" AS BIGINT) << 48) + \"offset\" AS transaction_id, ts, customer, amount, "
    "description, category, card_type, account, "
    "struct_pack(latitude := latitude, longitude := longitude, city := city, country := 'N/A') AS location, city "
    "FROM va WHERE valid AND line IS NOT NULL) "
)
_TOTAL = "CAST(sum(CAST(amount AS DECIMAL(28, 6))) AS DOUBLE)"

READ_TOPIC_MESSAGES_SQL = (
    'SELECT topic, "partition", "offset", "timestamp", decode(value) AS value_text FROM txn_messages'
)
STREAM_TRANSACTION_IDS_SQL = (
    'SELECT "partition", "offset", (CAST("partition" AS BIGINT) << 48) + "offset" AS transaction_id FROM txn_messages'
)
STREAM_JOB_SQL = (
    _MESSAGE_TX + "SELECT window_start, transaction_id, ts, customer, amount, description, category, card_type, "
    "account, location FROM tx"
)
STREAM_TRANSACTIONS_BY_CITY_SQL = (
    _MESSAGE_TX + "SELECT window_start, city, count(*) AS transactions FROM tx GROUP BY window_start, city"
)
STREAM_LARGE_PAYMENTS_BY_CUSTOMER_SQL = (
    _MESSAGE_TX + "SELECT window_start, customer, count(*) AS large_payments FROM tx WHERE amount > 500 "
    "GROUP BY window_start, customer"
)
STREAM_CUSTOMER_ACTIVITY_BY_CITY_SQL = (
    _MESSAGE_TX + "SELECT window_start, city, customer, count(*) AS transactions FROM tx "
    "GROUP BY window_start, city, customer"
)
STREAM_LEISURE_TRANSACTIONS_SQL = (
    _MESSAGE_TX + "SELECT window_start, transaction_id, ts, customer, amount, description, category, card_type, "
    "account, location FROM tx WHERE category = 'OCIO'"
)
STREAM_TOP_CUSTOMERS_SQL = (
    _MESSAGE_TX + f"SELECT window_start, {_TOTAL} AS total_spent, customer FROM tx GROUP BY window_start, customer "
    "ORDER BY window_start, total_spent DESC, customer ASC NULLS FIRST"
)
STREAM_CARD_SPEND_BY_CITY_SQL = (
    _MESSAGE_TX + f"SELECT window_start, city, card_type, {_TOTAL} AS total_spent FROM tx "
    "GROUP BY window_start, city, card_type"
)
STREAM_PERIOD_HISTORY_BY_CUSTOMER_SQL = (
    _MESSAGE_TX + "SELECT window_start, customer, list(struct_pack(transaction_id := transaction_id, ts := ts, "
    "amount := amount, description := description, category := category, card_type := card_type, "
    "account := account, city := city) ORDER BY transaction_id, ts) AS transactions FROM tx "
    "WHERE ts > TIMESTAMP '2009-01-01 00:00:00' AND ts < TIMESTAMP '2009-01-30 00:00:00' "
    "GROUP BY window_start, customer"
)

"""The stream job: per-window metrics over the payments topic, published per topic.

A window is the 5-second span, counted from the epoch, that holds a message's
topic timestamp; it plays the part of one micro-batch of the original design,
so every metric restarts in every window. Results must not depend on how the
stream happens to cut micro-batches, and a message must count in its own
window even when a lagging topic partition delivers it late. A streaming
aggregation with a watermark would drop such messages, and one without a
watermark keeps state forever. Instead each micro-batch:

1. sets invalid messages aside (one folder per batch, replaced on replay);
2. appends its valid transactions to a transaction store kept in hour
   folders, one sub-folder per batch (replaced on replay);
3. recomputes every metric for the windows this batch touched, reading only
   those windows from the store (hour folders are pruned, Parquet min/max
   statistics skip files of other windows), and writes all seven metrics of
   those windows, with their messages, into the batch's own results folder
   in a single job.

The current result of a window is the one written by the latest batch that
touched it (:func:`current`), so a late message or a replayed batch replaces a
window's results and never adds to them, and a restart resumes from the
query checkpoint. Each batch writes a handful of files per output however
many windows it covers, and a micro-batch runs a fixed, small number of jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions.messages import JSON_TIMESTAMP_FORMAT, json_value, tuple_of, tuple_text
from paylens.operators import metrics
from paylens.operators.lines import to_typed_record
from paylens.sources.console import print_rows
from paylens.sources.tables import path_exists
from paylens.streaming.parse import WINDOW_SECONDS, parse_messages, window_id

BY = ("window_start",)

# Output topic of each per-window metric.
TOPICS = {
    "transactions_by_city": "topicoTransaccionesCiudad",
    "large_payments_by_customer": "topicoClientesSupQuini",
    "customer_activity_by_city": "topicoClienteCiudad",
    "leisure_transactions": "topicoTransaccionesOcio",
    "period_history_by_customer": "topicoTransaccionesUltimoMes",
    "top_customers": "topicoMejoresClientes",
    "card_spend_by_city": "topicoTarjetasCiudad",
}
ALL_METRICS = tuple(TOPICS)
# Metrics that also have a tuple-text rendering.
TUPLE_METRICS = (
    "transactions_by_city",
    "large_payments_by_customer",
    "customer_activity_by_city",
    "top_customers",
    "card_spend_by_city",
)

RESULT_DDL = (
    "metric string, window_start timestamp_ntz, payload string, topic string, value string, place int"
)
# Columns that come from folder names when an output is read back.
_FOLDERS = ", hour bigint, batch_id bigint"

STREAM_COLUMNS = ["window_start", "transaction_id", "ts", "customer", "amount", "description", "category",
                  "card_type", "account", "location"]


def window_metric(name: str, tx: DataFrame) -> DataFrame:
    """One metric per window over stream transactions (``window_start`` leads)."""
    if name == "transactions_by_city":
        return metrics.transactions_by_city(tx, by=BY)
    if name == "large_payments_by_customer":
        return metrics.large_payments_by_customer(tx, by=BY)
    if name == "customer_activity_by_city":
        return metrics.customer_activity_by_city(tx, by=BY)
    if name == "leisure_transactions":
        return metrics.transactions_in_category(tx).select(*STREAM_COLUMNS)
    if name == "period_history_by_customer":
        return metrics.period_history_by_customer(tx, by=BY, id_col="transaction_id")
    if name == "top_customers":
        return metrics.spend_by_customer(tx, by=BY).select("window_start", "total_spent", "customer")
    if name == "card_spend_by_city":
        return metrics.card_spend_by_city(tx, by=BY)
    raise ValueError(f"unknown stream metric {name!r}")


def encode_messages(name: str, result: DataFrame, message_format: str = "json") -> DataFrame:
    """(window_start, topic, value) messages for a metric's rows; messages carry no key."""
    topic = F.lit(TOPICS[name])
    if message_format == "json":
        value = json_value(*result.columns)
    elif message_format == "tuple":
        value = _tuple_value(name)
    else:
        raise ValueError("message_format must be 'json' or 'tuple'")
    return result.select("window_start", topic.alias("topic"), value.alias("value"))


def window_results(tx: DataFrame, metric_names: Sequence[str], message_format: str = "json") -> DataFrame:
    """All requested metrics of the given windows as one frame, one row per metric row.

    Columns: metric, window_start, payload (the row as JSON, for reading the
    typed result back), topic, value (the message to publish where it is not the
    payload itself; metrics of whole records are sent as JSON in either format)
    and place (the order in which ranked messages of a window are sent, else
    null). The seven aggregations share one scan of ``tx`` and are written by a
    single job.
    """
    parts = []
    for name in metric_names:
        result = window_metric(name, tx)
        payload = json_value(*result.columns)
        place = F.lit(None).cast("int")
        if name == "top_customers":
            place = F.row_number().over(Window.partitionBy("window_start").orderBy(*metrics.spend_order()))
        if message_format not in ("json", "tuple"):
            raise ValueError("message_format must be 'json' or 'tuple'")
        value = F.lit(None).cast("string")
        if message_format == "tuple" and name in TUPLE_METRICS:
            value = _tuple_value(name)
        parts.append(
            result.select(
                F.lit(name).alias("metric"),
                "window_start",
                payload.alias("payload"),
                F.lit(TOPICS[name]).alias("topic"),
                value.alias("value"),
                place.alias("place"),
            )
        )
    if not parts:
        return tx.sparkSession.createDataFrame([], RESULT_DDL)
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined


def _message() -> Column:
    """The text to publish for a stored result row."""
    return F.coalesce("value", "payload").alias("value")


def _tuple_value(name: str):
    c = F.col
    if name == "transactions_by_city":
        return tuple_of(tuple_text(c("city")), tuple_text(c("transactions")))
    if name == "large_payments_by_customer":
        return tuple_of(tuple_text(c("customer")), tuple_text(c("large_payments")))
    if name == "customer_activity_by_city":
        return tuple_of(tuple_of(tuple_text(c("city")), tuple_text(c("customer"))), tuple_text(c("transactions")))
    if name == "top_customers":
        return tuple_of(tuple_text(c("total_spent")), tuple_text(c("customer")))
    if name == "card_spend_by_city":
        return tuple_of(tuple_of(tuple_text(c("city")), tuple_text(c("card_type"))), tuple_text(c("total_spent")))
    raise ValueError(f"{name!r} has no tuple-text form")


HOUR_SECONDS = 3600


def _overwrite(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _hour(window_col: str = "window_start"):
    return F.floor(window_id(F.col(window_col)) / F.lit(HOUR_SECONDS))


def read_results(spark: SparkSession, layout: StreamLayout, metric: str, ddl: str) -> DataFrame:
    """The typed rows of one metric, each window as written by its latest batch."""
    if not path_exists(spark, layout.results):
        return spark.createDataFrame([], ddl)
    rows = current(spark.read.schema(RESULT_DDL + _FOLDERS).parquet(layout.results).where(F.col("metric") == metric))
    typed = F.from_json("payload", ddl, {"timestampNTZFormat": JSON_TIMESTAMP_FORMAT})
    return rows.select(typed.alias("_r")).select("_r.*")


def read_messages(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """(window_start, topic, value) of every published message, latest batch per window."""
    ddl = "window_start timestamp_ntz, topic string, value string"
    if not path_exists(spark, layout.results):
        return spark.createDataFrame([], ddl)
    rows = current(spark.read.schema(RESULT_DDL + _FOLDERS).parquet(layout.results), ("topic", "window_start"))
    return rows.select("window_start", "topic", _message())


def current(output: DataFrame, key: Sequence[str] = ("window_start",)) -> DataFrame:
    """Rows of each window as written by the latest batch that touched it.

    ``output`` is a stream output read back with its ``batch_id`` column;
    ``key`` names the window column (and, for topics, the topic).
    """
    latest = Window.partitionBy(*key)
    return (
        output.withColumn("_latest", F.max("batch_id").over(latest))
        .where(F.col("batch_id") == F.col("_latest"))
        .drop("_latest")
    )


@dataclass
class StreamLayout:
    """Folders of one stream job's outputs."""

    root: str

    @property
    def transactions(self) -> str:
        return f"{self.root}/transactions"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def results(self) -> str:
        """Every metric row of every window with its message, one folder per hour and batch."""
        return f"{self.root}/results"


@dataclass
class WindowBatchWriter:
    """The ``foreachBatch`` function of the stream job."""

    layout: StreamLayout
    metric_names: Sequence[str] = ALL_METRICS
    message_format: str = "json"
    publish: Callable[[DataFrame], None] | None = None
    preview_rows: int = 0

    window_seconds: int = WINDOW_SECONDS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of raw topic messages (Kafka's columns)."""
        spark = batch.sparkSession
        parsed = parse_messages(batch, self.window_seconds)
        parsed = parsed.withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(spark, parsed, batch_id)
        finally:
            parsed.unpersist()

    def _process(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        invalid = parsed.where(~F.col("valid")).select(
            "topic", "partition", "offset", "timestamp", "value_text", "reason", "batch_id"
        )
        _overwrite(invalid, self.layout.quarantine, "batch_id")

        tx = to_typed_record(parsed.where(F.col("valid")), keep=("window_start", "transaction_id", "batch_id"))
        tx = tx.withColumn("window_id", window_id(F.col("window_start"))).withColumn("hour", _hour())
        # One row for each hour that has a message, however far apart the hours are.
        spans = tx.groupBy("hour").agg(F.min("window_id").alias("lo"), F.max("window_id").alias("hi")).collect()
        if not spans:
            return
        _overwrite(tx, self.layout.transactions, "hour", "batch_id")

        touched = tx.select("window_id").distinct()
        lo, hi = min(s["lo"] for s in spans), max(s["hi"] for s in spans)
        hours = sorted(s["hour"] for s in spans)
        # Only the hour folders of this batch are listed; min/max statistics skip
        # files of other windows, and the semi-join keeps touched windows only.
        store = spark.read.option("basePath", self.layout.transactions).parquet(
            *[f"{self.layout.transactions}/hour={h}" for h in hours]
        )
        window_tx = (
            store.where(F.col("window_id").between(lo, hi))
            .join(touched, "window_id", "left_semi")
            .select(*STREAM_COLUMNS)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        stamp = F.lit(batch_id)
        try:
            results = window_results(window_tx, self.metric_names, self.message_format)
            stamped = results.withColumn("hour", _hour()).withColumn("batch_id", stamp)
            _overwrite(stamped, self.layout.results, "hour", "batch_id")
            if self.publish is not None:
                folders = [f"{self.layout.results}/hour={h}/batch_id={batch_id}" for h in hours]
                folders = [folder for folder in folders if path_exists(spark, folder)]
                if folders:
                    written = spark.read.schema(RESULT_DDL).parquet(*folders)
                    # The messages of a window are numbered and sent by one task, ranked ones in their order.
                    order = Window.partitionBy("topic", "window_start").orderBy(F.col("place").asc_nulls_last(), "value")
                    messages = written.select("window_start", "topic", _message(), "place")
                    numbered = messages.withColumn("position", F.row_number().over(order).cast("long"))
                    self.publish(numbered.select("window_start", "topic", "position", "value", stamp.alias("batch_id")))
            if self.preview_rows:
                first = Window.partitionBy("window_start").orderBy("transaction_id")
                shown = window_tx.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= self.preview_rows)
                print_rows(shown.drop("_n").orderBy("window_start", "transaction_id"))
        finally:
            window_tx.unpersist()


def run_stream(
    messages: DataFrame,
    output_dir: str,
    checkpoint_location: str,
    metric_names: Sequence[str] = ALL_METRICS,
    message_format: str = "json",
    publish: Callable[[DataFrame], None] | None = None,
    trigger: dict | None = None,
    preview_rows: int = 0,
    window_seconds: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Start the stream job over a streaming frame of topic messages.

    ``messages`` has Kafka's source columns (``sources.read_topic`` or
    ``sources.read_topic_files``). Outputs go under ``output_dir``; read
    positions and batch progress are kept in ``checkpoint_location``.
    ``publish`` sends each window's messages (window_start, topic, position in
    the window, value, batch_id), for example ``lambda m:
    sources.write_topic(m, servers)``; without it messages are
    kept with the results under ``<output_dir>/results`` (``read_messages``). The default trigger fires
    every 5 seconds.
    """
    writer = WindowBatchWriter(
        StreamLayout(output_dir.rstrip("/")),
        metric_names=tuple(metric_names),
        message_format=message_format,
        publish=publish,
        preview_rows=preview_rows,
        window_seconds=window_seconds,
    )
    trig = trigger or {"processingTime": f"{window_seconds} seconds"}
    return (
        messages.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trig)
        .start()
    )

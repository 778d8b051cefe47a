"""Stateless parsing of topic messages; valid on streaming and static frames alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.lines import csv_fields, evaluate_once, parse_fields
from paylens import schema

WINDOW_SECONDS = 5
_EPOCH = "1970-01-01 00:00:00"
_PARTITION_SHIFT = 48  # transaction_id = partition * 2^48 + offset


def message_transaction_id() -> Column:
    """Unique within one topic and the same on every run, restart and replay."""
    return F.shiftleft(F.col("partition").cast("long"), _PARTITION_SHIFT) + F.col("offset")


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the ``seconds``-long window, counted from the epoch, holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


def window_id(start: Column) -> Column:
    """Seconds from the epoch to a window start: the partition key of window outputs."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), start)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic position, UTF-8 text of the value (null when the value is null) and window."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value_text"),
    )


def parse_messages(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every message with its window, transaction id, parsed fields, validity and reason.

    A value is one CSV data line with the export's eleven fields and is parsed,
    normalised, validated and categorised exactly like a line of an export
    file. Null values and the header text are invalid.
    """
    decoded = decode_messages(messages).select(
        "*",
        window_start(F.col("timestamp"), seconds).alias("window_start"),
        message_transaction_id().alias("transaction_id"),
    )
    keep = ("topic", "partition", "offset", "timestamp", "value_text", "window_start", "transaction_id")
    fields = csv_fields("value_text")
    split = evaluate_once(
        decoded, keep, {n: F.nullif(fields.getField(n), F.lit("")) for n in schema.RAW_FIELDS}
    )
    parsed = parse_fields(split, keep=keep)
    reason = F.when(F.col("value_text").isNull(), F.lit("null value")).otherwise(F.col("reason"))
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())

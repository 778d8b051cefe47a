"""Export files loaded once each, as they arrive.

A ledger keeps one report per loaded file. Files that are in it are left out
of every further run; all others are parsed, their transactions and invalid
lines are stored, and the reports that make them count are entered last. A run
that stops halfway therefore leaves nothing behind that a reader would see.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens import schema
from paylens.operators.lines import parse_lines, quarantine_lines, to_typed_record
from paylens.plans.lines import TYPED_LINES_SQL
from paylens.session import scratch_folder
from paylens.sources.ledger import Ledger, missing_from
from paylens.sources.tables import lines_path
from paylens.sources.topic import stream_parquet

REPORT = (
    "file_name string, lines long, skipped long, transactions long, invalid long, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)
TRANSACTION = (
    "file_name string, line_no int, ts timestamp_ntz, customer string, amount double, description string, "
    "category string, card_type string, account long, "
    "location struct<latitude:double,longitude:double,city:string,country:string>"
)
INVALID = "line_id long, file_name string, line_no int, line string, reason string"


def load_ledger(spark: SparkSession, store: str) -> Ledger:
    """The ledger of the files loaded into ``store``."""
    return Ledger(spark, store.rstrip("/"), REPORT)


def load_exports(lines: DataFrame, store: str) -> None:
    """Load the files of ``lines`` (line_id, file_name, line_no, line) that ``store`` does not hold yet.

    Every file must be whole. Files are told apart by their exact names, so a
    file that is sent again under its name is left out, whatever it holds.
    """
    ledger = load_ledger(lines.sparkSession, store)
    new = missing_from(lines, ledger.entries(), ["file_name"])
    if new.isEmpty():
        return
    parsed = parse_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        step = ledger.new_step()
        ledger.write(step, "transactions", to_typed_record(parsed.where("valid"), keep=("file_name", "line_no")))
        ledger.write(step, "quarantine", quarantine_lines(parsed))
        all_lines = new.groupBy("file_name").agg(F.count("*").alias("lines"))
        data = parsed.groupBy("file_name").agg(
            F.count_if("valid").alias("transactions"),
            F.count_if(~F.col("valid")).alias("invalid"),
            F.min(F.when(F.col("valid"), F.col("ts"))).alias("first_ts"),
            F.max(F.when(F.col("valid"), F.col("ts"))).alias("last_ts"),
        )
        valid, invalid = (F.coalesce(name, F.lit(0).cast("long")) for name in ("transactions", "invalid"))
        report = all_lines.join(data, "file_name", "left").select(
            "file_name",
            "lines",
            (F.col("lines") - valid - invalid).alias("skipped"),
            valid.alias("transactions"),
            invalid.alias("invalid"),
            "first_ts",
            "last_ts",
        )
        ledger.finish(step, report)
    finally:
        parsed.unpersist()


def load_stream(lines: DataFrame, store: str, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Load files as they arrive in a stream of lines; each micro-batch must hold whole files."""
    return (
        lines.writeStream.foreachBatch(lambda batch, _: load_exports(batch, store))
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def load_reports(spark: SparkSession, store: str) -> DataFrame:
    """One row per loaded file: its lines, how many were skipped, valid and invalid, and its span of time."""
    return load_ledger(spark, store).entries().drop("step")


def loaded_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The transactions of all loaded files."""
    return load_ledger(spark, store).table("transactions", TRANSACTION)


def loaded_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The invalid lines of all loaded files."""
    return load_ledger(spark, store).table("quarantine", INVALID)


def load_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every exported file that has arrived, and report on each of them."""
    root = scratch_folder(spark, "loads")
    arriving = stream_parquet(spark, lines_path(tables_dir), schema.LINES)
    load_stream(arriving, f"{root}/store", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    return load_reports(spark, f"{root}/store")


# --- The reports stated in SQL over a ``txn_lines`` view, to check the job. ---
LOAD_REPORTS_SQL = (
    TYPED_LINES_SQL
    + ", counts AS (SELECT file_name, count(*) AS lines FROM txn_lines GROUP BY file_name), "
    "data AS (SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE valid) AS transactions, "
    "min(ts) FILTER (WHERE valid) AS first_ts, max(ts) FILTER (WHERE valid) AS last_ts FROM va GROUP BY file_name) "
    "SELECT file_name, lines, lines - coalesce(rows, 0) AS skipped, coalesce(transactions, 0) AS transactions, "
    "coalesce(rows - transactions, 0) AS invalid, first_ts, last_ts FROM counts LEFT JOIN data USING (file_name)"
)

"""The batch job: exported CSV lines to typed transactions and seven Avro metrics.

Lines are parsed once. Blank lines and header copies are dropped, invalid
lines are set aside with their origin (or fail the job), and valid lines
become typed, categorised transactions numbered 1..N in time order. The
transactions are stored by column, so the seven metrics, the customer and
account tables and the SQL views each read their own columns of one copy
instead of re-parsing the input for every output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import dimensions, metrics
from paylens.operators.lines import parse_lines, quarantine_lines, to_typed_record
from paylens.operators.numbering import number_rows
from paylens.operators.totals import sum_exactly
from paylens.plans.lines import BATCH_TRANSACTIONS_SQL as _TX
from paylens.session import scratch_folder
from paylens.sources.avro import write_avro
from paylens.sources.console import preview as show_preview
from paylens.sources.tables import read_lines, stored_by_column

# Output folder of each batch metric under the job's output folder.
METRIC_FOLDERS = {
    "transactions_by_city": "city_counts",
    "large_payments_by_amount": "large_payments",
    "customer_activity_by_city": "customer_city",
    "leisure_transactions": "leisure",
    "transactions_in_period": "period",
    "top_customers": "top_customers",
    "card_spend_by_city": "card_city",
}
ALL_METRICS = tuple(METRIC_FOLDERS)
QUARANTINE_FOLDER = "quarantine"
PREVIEW_ROWS = 10

# Views the job registers for SQL users.
CUSTOMERS_VIEW = "customers"
TRANSACTIONS_VIEW = "transactions"
ACCOUNTS_VIEW = "accounts"


def transaction_order() -> list:
    """Order of transaction numbers: time, then every other field, nulls first."""
    return [
        F.col(c).asc_nulls_first()
        for c in (
            "ts",
            "customer",
            "amount",
            "description",
            "card_type",
            "account",
            "location.latitude",
            "location.longitude",
            "location.city",
        )
    ]


def batch_transactions(parsed: DataFrame, with_ids: bool = True) -> DataFrame:
    """Typed transactions of the valid parsed lines, numbered when ``with_ids``."""
    typed = to_typed_record(parsed.where(F.col("valid")))
    if not with_ids:
        return typed
    return number_rows(typed, transaction_order())


@dataclass
class BatchOutputs:
    """What one batch run produced: the tables and each metric, by name."""

    transactions: DataFrame
    customers: DataFrame
    accounts: DataFrame
    quarantine: DataFrame
    metrics: dict[str, DataFrame] = field(default_factory=dict)
    output_dir: str = ""


def _metric(name: str, tx: DataFrame, customers: DataFrame) -> DataFrame:
    if name == "transactions_by_city":
        return metrics.transactions_by_city(tx)
    if name == "large_payments_by_amount":
        return metrics.large_payments_by_amount(tx, customers=customers)
    if name == "customer_activity_by_city":
        return metrics.customer_activity_by_city(tx, customers=customers)
    if name == "leisure_transactions":
        return metrics.transactions_in_category(tx)
    if name == "transactions_in_period":
        return metrics.transactions_in_period(tx)
    if name == "top_customers":
        return metrics.top_customers(tx, customers=customers)
    if name == "card_spend_by_city":
        return metrics.card_spend_by_city(tx)
    raise ValueError(f"unknown batch metric {name!r}")


def run_batch(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    metric_names: Sequence[str] = ALL_METRICS,
    on_error: str = "quarantine",
    preview: bool = True,
    register_views: bool = True,
    with_ids: bool = True,
) -> BatchOutputs:
    """Run the batch job over a lines table and append each metric to its Avro folder.

    ``lines`` has (line_id, file_name, line_no, line), as read by
    ``sources.read_lines`` or ``sources.read_export_files``. ``on_error`` is
    ``"quarantine"`` (invalid lines go to ``<output_dir>/quarantine``) or
    ``"fail"`` (the first invalid line stops the job). ``with_ids=False``
    skips transaction numbering when no output needs the ids; the transactions
    view, which always shows them, is then left as it is. The views are global too,
    so that any session of the application can read them (``global_temp``).
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    out = output_dir.rstrip("/")
    parsed = parse_lines(lines)
    if on_error == "fail":
        message = F.concat(F.lit("invalid line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
        parsed = parsed.where(F.assert_true(F.col("valid"), message).isNull())
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    # What outlives the parsed lines is stored: computed once, whoever reads it, and held by no executor.
    try:
        quarantine = stored_by_column(quarantine_lines(parsed), "invalid-lines")
        if on_error == "quarantine":
            write_avro(quarantine, f"{out}/{QUARANTINE_FOLDER}")
        tx = batch_transactions(parsed, with_ids=with_ids)
        if not with_ids:
            tx = stored_by_column(tx, "transactions")
    finally:
        parsed.unpersist()
    customers = dimensions.customers(tx)
    accounts = dimensions.accounts(tx)
    if register_views:
        views = {CUSTOMERS_VIEW: customers, ACCOUNTS_VIEW: accounts} | ({TRANSACTIONS_VIEW: tx} if with_ids else {})
        for name, table in views.items():
            table.createOrReplaceTempView(name)
            table.createOrReplaceGlobalTempView(name)
    if preview:
        for table in (customers, accounts, tx):
            show_preview(table, PREVIEW_ROWS)

    results: dict[str, DataFrame] = {}
    for name in metric_names:
        results[name] = stored_by_column(_metric(name, tx, customers), "metric")
        write_avro(results[name], f"{out}/{METRIC_FOLDERS[name]}")
        if preview:
            show_preview(results[name], PREVIEW_ROWS)
    return BatchOutputs(tx, customers, accounts, quarantine, results, out)


def _run_for(spark: SparkSession, tables_dir: str, names: Sequence[str], with_ids: bool) -> BatchOutputs:
    return run_batch(
        spark,
        read_lines(spark, tables_dir),
        scratch_folder(spark, "batch-job"),
        metric_names=names,
        with_ids=with_ids,
    )


def batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job over the exported lines; returns the numbered transactions."""
    return _run_for(spark, tables_dir, ALL_METRICS, with_ids=True).transactions


def batch_transactions_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metric: transactions per city."""
    return _run_for(spark, tables_dir, ["transactions_by_city"], False).metrics["transactions_by_city"]


def batch_large_payments_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metric: payments above 500 per (amount, customer), customer shown."""
    return _run_for(spark, tables_dir, ["large_payments_by_amount"], False).metrics["large_payments_by_amount"]


def batch_customer_activity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metric: transactions per (city, customer), via the customer dimension."""
    return _run_for(spark, tables_dir, ["customer_activity_by_city"], False).metrics["customer_activity_by_city"]


def batch_leisure_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metric: numbered leisure transactions."""
    return _run_for(spark, tables_dir, ["leisure_transactions"], True).metrics["leisure_transactions"]


def batch_transactions_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metric: distinct (customer, ts, amount) in [2009-01-01, 2009-01-30)."""
    return _run_for(spark, tables_dir, ["transactions_in_period"], False).metrics["transactions_in_period"]


def batch_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metric: every customer ranked by exact total spend."""
    return _run_for(spark, tables_dir, ["top_customers"], False).metrics["top_customers"]


def batch_card_spend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch metric: exact spend per (city, card type)."""
    return _run_for(spark, tables_dir, ["card_spend_by_city"], False).metrics["card_spend_by_city"]


def batch_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch side output: the customer dimension, registered as the customers view."""
    return _run_for(spark, tables_dir, [], False).customers


def batch_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch side output: customer and account per transaction, registered as the accounts view."""
    return _run_for(spark, tables_dir, [], False).accounts


def statement_of_views(spark: SparkSession) -> DataFrame:
    """Number, total and time span of transactions per customer and account, from the views of the last batch run.

    Any session of the application that ran the batch job can ask for it. The
    views meet after aggregation, with one row per customer and account.
    """
    customers, accounts, tx = (
        spark.table(f"global_temp.{name}") for name in (CUSTOMERS_VIEW, ACCOUNTS_VIEW, TRANSACTIONS_VIEW)
    )
    totals = sum_exactly(
        tx,
        [F.col("customer").alias("payer"), F.col("account").alias("charged")],
        also={
            "transactions": (F.count(F.lit(1)), F.sum),
            "first_ts": (F.min("ts"), F.min),
            "last_ts": (F.max("ts"), F.max),
        },
    )
    known = customers.select(F.col("customer").alias("name"))
    pairs = accounts.distinct().join(known, F.col("customer").eqNullSafe(F.col("name")), "left_semi")
    same = F.col("customer").eqNullSafe(F.col("payer")) & F.col("account").eqNullSafe(F.col("charged"))
    return pairs.join(totals, same).select("customer", "account", "transactions", "total_spent", "first_ts", "last_ts")


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job without metrics, then report on its shared views from a second session."""
    _run_for(spark, tables_dir, [], with_ids=True)
    return statement_of_views(spark.newSession())


# --- The batch outputs stated in SQL over a ``txn_lines`` view, to check the job. ---

_TOTAL = "CAST(sum(CAST(amount AS DECIMAL(28, 6))) AS DOUBLE)"
BATCH_JOB_SQL = _TX + "SELECT * FROM tx"
BATCH_TRANSACTIONS_BY_CITY_SQL = _TX + "SELECT location.city AS city, count(*) AS transactions FROM tx GROUP BY 1"
BATCH_LARGE_PAYMENTS_BY_AMOUNT_SQL = (
    _TX + "SELECT count(*) AS large_payments, customer FROM tx WHERE amount > 500 GROUP BY amount, customer"
)
BATCH_CUSTOMER_ACTIVITY_BY_CITY_SQL = (
    _TX + "SELECT location.city AS city, customer, count(*) AS transactions FROM tx GROUP BY 1, 2"
)
BATCH_LEISURE_TRANSACTIONS_SQL = _TX + "SELECT * FROM tx WHERE category = 'OCIO'"
BATCH_TRANSACTIONS_IN_PERIOD_SQL = (
    _TX + "SELECT DISTINCT customer, ts, amount FROM tx "
    "WHERE ts >= TIMESTAMP '2009-01-01 00:00:00' AND ts < TIMESTAMP '2009-01-30 00:00:00'"
)
BATCH_TOP_CUSTOMERS_SQL = (
    _TX + f"SELECT customer, {_TOTAL} AS total_spent FROM tx GROUP BY customer "
    "ORDER BY total_spent DESC, customer ASC NULLS FIRST"
)
BATCH_CARD_SPEND_BY_CITY_SQL = (
    _TX + f"SELECT location.city AS city, card_type, {_TOTAL} AS total_spent FROM tx GROUP BY 1, 2"
)
BATCH_CUSTOMERS_SQL = _TX + "SELECT DISTINCT customer FROM tx"
BATCH_ACCOUNTS_SQL = _TX + "SELECT customer, account FROM tx"

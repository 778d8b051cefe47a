"""The metrics, each written once for batch tables and per-window stream batches.

Every function takes a transaction frame with the typed record's columns
(``customer``, ``amount``, ``category``, ``card_type``, ``ts``,
``location.city`` ...). ``by`` names leading grouping columns such as
``window_start``, so a stream computes the same metric per window.

Money is summed exactly and rounded once to a double, so totals do not depend
on row order or partitioning (see :mod:`paylens.operators.totals`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.categories import LEISURE
from paylens.operators.dimensions import join_customers
from paylens.operators.totals import sum_exactly

LARGE_PAYMENT_THRESHOLD = 500.0
# The reporting period of the period metrics: 1 January 2009 to 30 January 2009.
PERIOD_START = dt.datetime(2009, 1, 1)
PERIOD_END = dt.datetime(2009, 1, 30)


def _city() -> Column:
    return F.col("location.city")


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def transactions_by_city(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of transactions per city (null city is one group)."""
    return tx.groupBy(*by, _city().alias("city")).agg(F.count(F.lit(1)).alias("transactions"))


def large_payments_by_amount(
    tx: DataFrame,
    threshold: float = LARGE_PAYMENT_THRESHOLD,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Count of payments above ``threshold`` per (amount, customer), showing only the customer.

    A customer appears once per distinct amount it paid above the threshold.
    """
    counted = (
        tx.where(F.col("amount") > F.lit(threshold))
        .groupBy("amount", "customer")
        .agg(F.count(F.lit(1)).alias("large_payments"))
    )
    if customers is not None:
        counted = join_customers(counted, customers)
    return counted.select("large_payments", "customer")


def large_payments_by_customer(
    tx: DataFrame, threshold: float = LARGE_PAYMENT_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Number of payments above ``threshold`` per customer."""
    return (
        tx.where(F.col("amount") > F.lit(threshold))
        .groupBy(*by, "customer")
        .agg(F.count(F.lit(1)).alias("large_payments"))
    )


def customer_activity_by_city(
    tx: DataFrame, customers: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Number of transactions per (city, customer); it counts payments, not customers."""
    counted = tx.groupBy(*by, _city().alias("city"), "customer").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    if customers is not None:
        counted = join_customers(counted, customers)
    return counted.select(*by, "city", "customer", "transactions")


def transactions_in_category(tx: DataFrame, category: str = LEISURE) -> DataFrame:
    """Whole transactions of one category (leisure by default)."""
    return tx.where(F.col("category") == F.lit(category))


def transactions_in_period(
    tx: DataFrame, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END
) -> DataFrame:
    """Distinct (customer, ts, amount) with start <= ts < end, sorted by customer in each part."""
    return (
        tx.where((F.col("ts") >= _ntz(start)) & (F.col("ts") < _ntz(end)))
        .select("customer", "ts", "amount")
        .distinct()
        .sortWithinPartitions(F.col("customer").asc_nulls_first())
    )


def spend_by_customer(tx: DataFrame, by: Sequence[str] = (), customers: DataFrame | None = None) -> DataFrame:
    """Exact total spend per customer, unordered."""
    totals = sum_exactly(tx, [*by, "customer"])
    if customers is not None:
        totals = join_customers(totals, customers)
    return totals.select(*by, "customer", "total_spent")


def spend_order(by: Sequence[str] = ()) -> list[Column]:
    """Highest total first, equal totals by customer (code point order, null first)."""
    return [*[F.col(c).asc() for c in by], F.col("total_spent").desc(), F.col("customer").asc_nulls_first()]


def top_customers(
    tx: DataFrame, n: int | None = None, customers: DataFrame | None = None
) -> DataFrame:
    """Every customer ranked by total spend; ``n`` keeps only the first ``n`` (a top-k)."""
    ranked = spend_by_customer(tx, customers=customers).orderBy(*spend_order())
    return ranked.limit(n) if n is not None else ranked


def card_spend_by_city(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact total amount per (city, card type); money, not a count."""
    return sum_exactly(tx, [*by, _city().alias("city"), "card_type"])


def period_history_by_customer(
    tx: DataFrame,
    start: dt.datetime = PERIOD_START,
    end: dt.datetime = PERIOD_END,
    by: Sequence[str] = (),
    id_col: str = "payment_id",
) -> DataFrame:
    """Each customer's whole records strictly between ``start`` and ``end`` in one list.

    Elements are sorted by id and then time. Filtering happens before the
    shuffle and the partial ``collect_list`` runs map-side, but one customer's
    list is by definition a single row.
    """
    element = F.struct(
        F.col(id_col).alias(id_col),
        F.col("ts").alias("ts"),
        F.col("amount").alias("amount"),
        F.col("description").alias("description"),
        F.col("category").alias("category"),
        F.col("card_type").alias("card_type"),
        F.col("account").alias("account"),
        _city().alias("city"),
    )
    return (
        tx.where((F.col("ts") > _ntz(start)) & (F.col("ts") < _ntz(end)))
        .groupBy(*by, "customer")
        .agg(F.array_sort(F.collect_list(element)).alias("transactions"))
    )


def category_totals(tx: DataFrame) -> DataFrame:
    """Count and exact total of transactions per category."""
    return sum_exactly(tx, ["category"], also={"transactions": (F.count(F.lit(1)), F.sum)})

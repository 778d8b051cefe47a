"""Customer and account tables derived from transactions, and the customer join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customers(tx: DataFrame) -> DataFrame:
    """The customer dimension: distinct normalised names, null being one.

    ``distinct`` aggregates map-side first, so only one row per name and task
    crosses the shuffle, even for a customer holding a large share of rows.
    """
    return tx.select("customer").distinct()


def accounts(tx: DataFrame) -> DataFrame:
    """Customer and account of every transaction, repeats kept."""
    return tx.select("customer", "account")


def join_customers(tx: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join on the name where null matches null; the dimension's name is kept.

    When the dimension is built from the same rows the join neither adds nor
    removes a row. Metrics that group by customer join after aggregating, so
    only one row per group meets the dimension.
    """
    left = tx.withColumnRenamed("customer", "_tx_customer")
    joined = left.join(dimension, left["_tx_customer"].eqNullSafe(dimension["customer"]), "inner")
    return joined.drop("_tx_customer")

"""Typed transactions from the payments landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.categories import categorize
from paylens.functions.location import nest_location
from paylens.functions.text import normalize_text

TEXT_COLUMNS = ("customer", "city", "card_type", "description")


def normalize_payments(payments: DataFrame) -> DataFrame:
    """payment_id with customer, city, card_type and description normalised; every row kept."""
    return payments.select("payment_id", *[normalize_text(c).alias(c) for c in TEXT_COLUMNS])


def valid_payments(payments: DataFrame) -> DataFrame:
    """Rows whose amount is present and finite; repeated deliveries are kept.

    Written as a plain conjunction so ``amount IS NOT NULL`` and later range
    predicates on the amount reach the Parquet scan.
    """
    amount = F.col("amount")
    return payments.where(amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))))


def payment_transactions(payments: DataFrame, valid_only: bool = True) -> DataFrame:
    """Payments as typed transactions keyed by payment_id.

    Text is normalised, the category assigned and the location nested, exactly
    as for transactions parsed from export lines.
    """
    rows = valid_payments(payments) if valid_only else payments
    description = normalize_text("description")
    return rows.select(
        "payment_id",
        "ts",
        normalize_text("customer").alias("customer"),
        "amount",
        description.alias("description"),
        categorize(description).alias("category"),
        normalize_text("card_type").alias("card_type"),
        "account",
        nest_location("latitude", "longitude", "city").alias("location"),
    )

"""Queries over the typed payments landing table.

Valid payments are those with a present, finite amount; repeated deliveries
count again. Text is normalised (trimmed of controls, upper-cased, empty as
null) before any grouping, so case and surrounding white space never split a
group. Each query has a ``*_SQL`` constant beside it stating the same result
in plain SQL over a ``payments`` view, used to check the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.categories import categorize
from paylens.functions.location import nest_location
from paylens.functions.text import normalize_text
from paylens.operators import dimensions, metrics, movements
from paylens.operators.numbering import number_rows
from paylens.operators.payments import normalize_payments, payment_transactions, valid_payments
from paylens.sources.tables import read_payments

# SQL building blocks: normalised text, category and the valid-payments view.
_NORM = "nullif(upper(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '')"
_CATEGORY = (
    "CASE WHEN {d} IN ('CAR INSURACE', 'HOME INSURANCE', 'LIFE INSURANCE') THEN 'SEGUROS' "
    "WHEN {d} IN ('CINEMA', 'RESTAURANT', 'SHOPPING MALL', 'SPORTS') THEN 'OCIO' "
    "WHEN {d} IN ('LEASING', 'RENT') THEN 'ARRENDAMIENTO' ELSE 'NNN' END"
)
_TOTAL = "CAST(sum(CAST(amount AS DECIMAL(28, 6))) AS DOUBLE)"
_NORMALISED = (
    "SELECT payment_id, ts, amount, account, latitude, longitude, "
    + ", ".join(f"{_NORM.format(c=c)} AS {c}" for c in ("customer", "city", "card_type", "description"))
    + " FROM payments"
)
_VALID = f"WITH n AS ({_NORMALISED}), v AS (SELECT * FROM n WHERE amount IS NOT NULL AND isfinite(amount)) "


def _valid_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_transactions(read_payments(spark, tables_dir))


TRANSACTIONS_BY_CITY_SQL = _VALID + "SELECT city, count(*) AS transactions FROM v GROUP BY city"


def transactions_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid payments per normalised city."""
    return metrics.transactions_by_city(_valid_tx(spark, tables_dir))


LARGE_PAYMENTS_BY_AMOUNT_SQL = (
    _VALID + "SELECT count(*) AS large_payments, customer FROM v WHERE amount > 500 GROUP BY amount, customer"
)


def large_payments_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments above 500 counted per (amount, customer), showing the customer only."""
    return metrics.large_payments_by_amount(_valid_tx(spark, tables_dir))


LARGE_PAYMENTS_BY_CUSTOMER_SQL = (
    _VALID + "SELECT customer, count(*) AS large_payments FROM v WHERE amount > 500 GROUP BY customer"
)


def large_payments_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments above 500 counted per customer."""
    return metrics.large_payments_by_customer(_valid_tx(spark, tables_dir))


CUSTOMER_ACTIVITY_BY_CITY_SQL = (
    _VALID + "SELECT city, customer, count(*) AS transactions FROM v GROUP BY city, customer"
)


def customer_activity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid payments per (city, customer)."""
    return metrics.customer_activity_by_city(_valid_tx(spark, tables_dir))


LEISURE_TRANSACTIONS_SQL = (
    _VALID
    + "SELECT payment_id, ts, customer, amount, description, "
    + _CATEGORY.format(d="description")
    + " AS category, card_type, account, "
    "struct_pack(latitude := latitude, longitude := longitude, city := city, country := 'N/A') AS location "
    "FROM v WHERE description IN ('CINEMA', 'RESTAURANT', 'SHOPPING MALL', 'SPORTS')"
)


def leisure_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments in the leisure category as whole typed records."""
    return metrics.transactions_in_category(_valid_tx(spark, tables_dir))


TRANSACTIONS_IN_PERIOD_SQL = (
    _VALID
    + "SELECT DISTINCT customer, ts, amount FROM v "
    "WHERE ts >= TIMESTAMP '2009-01-01 00:00:00' AND ts < TIMESTAMP '2009-01-30 00:00:00'"
)


def transactions_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, ts, amount) of valid payments in [2009-01-01, 2009-01-30)."""
    return metrics.transactions_in_period(_valid_tx(spark, tables_dir))


TOP_CUSTOMERS_SQL = (
    _VALID
    + f"SELECT customer, {_TOTAL} AS total_spent FROM v GROUP BY customer "
    "ORDER BY total_spent DESC, customer ASC NULLS FIRST"
)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer ranked by exact total spend, highest first."""
    return metrics.top_customers(_valid_tx(spark, tables_dir))


TOP_TEN_CUSTOMERS_SQL = TOP_CUSTOMERS_SQL + " LIMIT 10"


def top_ten_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of the spend ranking (a top-k, not a sort of everything)."""
    return metrics.top_customers(_valid_tx(spark, tables_dir), n=10)


CARD_SPEND_BY_CITY_SQL = (
    _VALID + f"SELECT city, card_type, {_TOTAL} AS total_spent FROM v GROUP BY city, card_type"
)


def card_spend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total amount per (city, card type)."""
    return metrics.card_spend_by_city(_valid_tx(spark, tables_dir))


PERIOD_HISTORY_BY_CUSTOMER_SQL = (
    _VALID
    + "SELECT customer, list(struct_pack(payment_id := payment_id, ts := ts, amount := amount, "
    "description := description, category := "
    + _CATEGORY.format(d="description")
    + ", card_type := card_type, account := account, city := city) ORDER BY payment_id, ts) AS transactions "
    "FROM v WHERE ts > TIMESTAMP '2009-01-01 00:00:00' AND ts < TIMESTAMP '2009-01-30 00:00:00' "
    "GROUP BY customer"
)


def period_history_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's valid payments strictly inside the period, gathered into one sorted list."""
    return metrics.period_history_by_customer(_valid_tx(spark, tables_dir))


CATEGORY_TOTALS_SQL = (
    _VALID
    + "SELECT "
    + _CATEGORY.format(d="description")
    + f" AS category, count(*) AS transactions, {_TOTAL} AS total_spent FROM v GROUP BY 1"
)


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and exact total of valid payments per spending category."""
    return metrics.category_totals(_valid_tx(spark, tables_dir))


CATEGORIZE_DESCRIPTIONS_SQL = (
    f"WITH n AS ({_NORMALISED}) SELECT description, "
    + _CATEGORY.format(d="description")
    + " AS category, count(*) AS payments FROM n GROUP BY description"
)


def categorize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct normalised description with its category and number of payments.

    Grouping first and categorising the groups evaluates the rules once per
    description rather than once per payment.
    """
    described = read_payments(spark, tables_dir).select(normalize_text("description").alias("description"))
    counted = described.groupBy("description").agg(F.count(F.lit(1)).alias("payments"))
    return counted.select("description", categorize("description").alias("category"), "payments")


NEST_LOCATION_SQL = (
    f"WITH n AS ({_NORMALISED}) SELECT payment_id, "
    "struct_pack(latitude := latitude, longitude := longitude, city := city, country := 'N/A') AS location FROM n"
)


def nest_location_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment's coordinates, normalised city and constant country as one struct."""
    payments = read_payments(spark, tables_dir)
    return payments.select("payment_id", nest_location("latitude", "longitude", "city").alias("location"))


NORMALIZE_TEXT_SQL = (
    "SELECT payment_id, "
    + ", ".join(f"{_NORM.format(c=c)} AS {c}" for c in ("customer", "city", "card_type", "description"))
    + " FROM payments"
)


def normalize_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with customer, city, card_type and description normalised."""
    return normalize_payments(read_payments(spark, tables_dir))


NUMBER_TRANSACTIONS_SQL = (
    _VALID
    + "SELECT row_number() OVER (ORDER BY ts NULLS FIRST, customer NULLS FIRST, amount NULLS FIRST, "
    "description NULLS FIRST, card_type NULLS FIRST, account NULLS FIRST, latitude NULLS FIRST, "
    "longitude NULLS FIRST, city NULLS FIRST, payment_id NULLS FIRST) AS transaction_id, payment_id, ts FROM v"
)


def number_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense transaction numbers 1..N over valid payments in time order.

    Ties on time are broken by normalised customer, amount, description, card,
    account, coordinates, city and payment id, so the numbering does not
    depend on how the input is split. Only the ordering keys go through the
    distributed sort.
    """
    tx = _valid_tx(spark, tables_dir).select(
        "payment_id",
        "ts",
        "customer",
        "amount",
        "description",
        "card_type",
        "account",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        F.col("location.city").alias("city"),
    )
    order = [
        F.col(c).asc_nulls_first()
        for c in (
            "ts",
            "customer",
            "amount",
            "description",
            "card_type",
            "account",
            "latitude",
            "longitude",
            "city",
            "payment_id",
        )
    ]
    return number_rows(tx, order, keep=["payment_id", "ts"])


DISTINCT_CUSTOMERS_SQL = _VALID + "SELECT DISTINCT customer FROM v"


def distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension over valid payments."""
    return dimensions.customers(_valid_tx(spark, tables_dir))


CUSTOMER_ACCOUNTS_SQL = _VALID + "SELECT customer, account FROM v"


def customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised customer and account of every valid payment, repeats kept."""
    return dimensions.accounts(_valid_tx(spark, tables_dir))


JOIN_CUSTOMER_DIMENSION_SQL = (
    _VALID
    + ", c AS (SELECT DISTINCT customer FROM v) "
    "SELECT v.payment_id, c.customer, v.amount FROM v JOIN c ON v.customer IS NOT DISTINCT FROM c.customer"
)


def join_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments joined to the customer dimension built from them (null matches null)."""
    tx = _valid_tx(spark, tables_dir)
    joined = dimensions.join_customers(tx.select("payment_id", "customer", "amount"), dimensions.customers(tx))
    return joined.select("payment_id", "customer", "amount")


def account_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and distance since the account's payment before, to find cards used in two distant places at once."""
    return movements.account_movements(valid_payments(read_payments(spark, tables_dir)))

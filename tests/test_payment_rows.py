"""Queries over payments and messages with expected rows written by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from paylens import schema
from paylens.plans import payments
from paylens.streaming import queries as stream

PAYMENTS = (
    "payment_id long, ts timestamp_ntz, customer string, amount double, description string, card_type string, "
    "account long, latitude double, longitude double, city string"
)
START, REFUND = dt.datetime(2009, 1, 1), dt.datetime(2009, 1, 6)
SECOND, LAST, END = dt.datetime(2009, 1, 2, 10), dt.datetime(2009, 1, 29, 23, 59, 59), dt.datetime(2009, 1, 30)
ROWS = [
    (1, START, " ana\t", 500.0, "Cinema", "visa", 1, 1.0, 2.0, "porto"),
    (2, SECOND, "Ana", 700.0, "cinema ", "VISA", 1, 1.0, 2.0, "Porto "),
    (2, SECOND, "Ana", 700.0, "cinema ", "VISA", 1, 1.0, 2.0, "Porto "),
    (3, END, "ANA", 500.01, "Rent", "Amex", 1, 1.0, 2.0, "PORTO"),
    (4, LAST, None, 20.0, None, None, 2, None, None, None),
    (5, REFUND, "Bo", None, "Rent", "Visa", 4, 1.0, 2.0, "Lyon"),
    (6, REFUND, "Bo", math.nan, "Sports", "Visa", 4, 1.0, 2.0, "Lyon"),
    (7, REFUND, "Cy", -20.0, "Car Insurace", "Visa", 3, 1.0, 2.0, "Lyon"),
]
EXPECTED = {
    payments.transactions_by_city: [("PORTO", 4), (None, 1), ("LYON", 1)],
    payments.large_payments_by_amount: [(2, "ANA"), (1, "ANA")],
    payments.large_payments_by_customer: [("ANA", 3)],
    payments.customer_activity_by_city: [("PORTO", "ANA", 4), (None, None, 1), ("LYON", "CY", 1)],
    payments.transactions_in_period: [("ANA", START, 500.0), ("ANA", SECOND, 700.0), (None, LAST, 20.0), ("CY", REFUND, -20.0)],
    payments.top_customers: [("ANA", 2400.01), (None, 20.0), ("CY", -20.0)],
    payments.top_ten_customers: [("ANA", 2400.01), (None, 20.0), ("CY", -20.0)],
    payments.card_spend_by_city: [("PORTO", "VISA", 1900.0), ("PORTO", "AMEX", 500.01), (None, None, 20.0), ("LYON", "VISA", -20.0)],
    payments.category_totals: [("OCIO", 3, 1900.0), ("ARRENDAMIENTO", 1, 500.01), ("NNN", 1, 20.0), ("SEGUROS", 1, -20.0)],
    payments.categorize_descriptions: [
        ("CINEMA", "OCIO", 3), ("RENT", "ARRENDAMIENTO", 2), (None, "NNN", 1), ("SPORTS", "OCIO", 1), ("CAR INSURACE", "SEGUROS", 1),
    ],
    payments.number_transactions: [(1, 1, START), (2, 2, SECOND), (3, 2, SECOND), (4, 7, REFUND), (5, 4, LAST), (6, 3, END)],
    payments.distinct_customers: [("ANA",), (None,), ("CY",)],
    payments.customer_accounts: [("ANA", 1)] * 4 + [(None, 2), ("CY", 3)],
    payments.join_customer_dimension: [
        (1, "ANA", 500.0), (2, "ANA", 700.0), (2, "ANA", 700.0), (3, "ANA", 500.01), (4, None, 20.0), (7, "CY", -20.0),
    ],
}


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder = tempfile.mkdtemp(prefix="paylens-test-")
    spark.createDataFrame(ROWS, PAYMENTS).write.parquet(f"{folder}/payments.parquet")
    messages = [
        (None, b"1/2/09 6:17,x", "payments", 3, 5, START, 0),
        (b"7", None, "payments", 0, 0, SECOND, 0),
        (None, "é,".encode(), "payments", 1, 1, SECOND, 0),
    ]
    spark.createDataFrame(messages, schema.MESSAGES).write.parquet(f"{folder}/txn_messages.parquet")
    return folder


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_rows(spark, tables, query):
    rows = [tuple(row) for row in query(spark, tables).collect()]
    if query in (payments.top_customers, payments.top_ten_customers):
        assert rows == EXPECTED[query]
    assert sorted(rows, key=str) == sorted(EXPECTED[query], key=str)


def test_whole_records(spark, tables):
    assert sorted(r.payment_id for r in payments.leisure_transactions(spark, tables).collect()) == [1, 2, 2]
    history = {r.customer: [t.payment_id for t in r.transactions] for r in payments.period_history_by_customer(spark, tables).collect()}
    assert history == {"ANA": [2, 2], None: [4], "CY": [7]}
    clean = payments.normalize_text_query(spark, tables).collect()
    assert len(clean) == len(ROWS) and (1, "ANA", "PORTO", "VISA", "CINEMA") in [tuple(r) for r in clean]
    places = {r.payment_id: tuple(r.location) for r in payments.nest_location_query(spark, tables).collect()}
    assert places[1] == (1.0, 2.0, "PORTO", "N/A") and places[4] == (None, None, None, "N/A")


def test_messages(spark, tables):
    texts = {(r.partition, r.offset): r.value_text for r in stream.read_topic_messages(spark, tables).collect()}
    assert texts == {(3, 5): "1/2/09 6:17,x", (0, 0): None, (1, 1): "é,"}
    ids = {r.partition: r.transaction_id for r in stream.stream_transaction_ids(spark, tables).collect()}
    assert ids == {3: 844424930131973, 0: 0, 1: 281474976710657}

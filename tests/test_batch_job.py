"""The batch job on small export files built by the test."""

from __future__ import annotations

import datetime as dt

import pytest

from paylens.operators.lines import parse_lines
from paylens.plans.batch import run_batch
from tests.fixtures import DIRTY_ROWS, GOLDEN_ROWS, LINES_DDL, lines_rows


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    rows = lines_rows({"a.csv": GOLDEN_ROWS[:6], "b.csv": GOLDEN_ROWS[6:]})
    lines = spark.createDataFrame(rows, LINES_DDL)
    out = str(tmp_path_factory.mktemp("batch"))
    return run_batch(spark, lines, out, preview=False)


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_transactions_are_numbered_in_time_order(golden):
    tx = golden.transactions.orderBy("transaction_id").collect()
    assert [r.transaction_id for r in tx] == list(range(1, 13))
    times = [r.ts for r in tx]
    assert times == sorted(times)
    assert tx[0].ts == dt.datetime(2008, 12, 31, 23, 59)
    assert tx[0].location.country == "N/A"


def test_city_counts(golden):
    assert _set(golden.metrics["transactions_by_city"]) == [("LYON", 3), ("MADRID", 5), ("PORTO", 4)]


def test_large_payments_by_amount_repeats_customer(golden):
    got = _set(golden.metrics["large_payments_by_amount"])
    assert got == [(1, "ANA"), (1, "BO"), (1, "CY"), (1, "DI"), (3, "ANA")]


def test_customer_activity(golden):
    assert _set(golden.metrics["customer_activity_by_city"]) == [
        ("LYON", "ANA", 1), ("LYON", "BO", 2), ("MADRID", "ANA", 3), ("MADRID", "BO", 1),
        ("MADRID", "DI", 1), ("PORTO", "CY", 3), ("PORTO", "DI", 1),
    ]


def test_leisure_and_period(golden):
    leisure = golden.metrics["leisure_transactions"].collect()
    assert sorted(r.description for r in leisure) == ["CINEMA", "RESTAURANT", "RESTAURANT", "SHOPPING MALL", "SPORTS"]
    period = golden.metrics["transactions_in_period"].collect()
    assert len(period) == 8
    times = {r.ts for r in period}
    assert dt.datetime(2009, 1, 1, 0, 0) in times and dt.datetime(2009, 1, 30, 0, 0) not in times


def test_top_customers_order_and_ties(golden):
    got = [tuple(r) for r in golden.metrics["top_customers"].collect()]
    assert got == [("ANA", 4350.5), ("BO", 1080.01), ("CY", 1000.0), ("DI", 1000.0)]


def test_card_spend(golden):
    assert _set(golden.metrics["card_spend_by_city"]) == [
        ("LYON", "AMEX", 750.5), ("LYON", "MASTERCARD", 500.01), ("LYON", "VISA", 500.0),
        ("MADRID", "AMEX", 300.0), ("MADRID", "MASTERCARD", 80.0), ("MADRID", "VISA", 3600.0),
        ("PORTO", "DINERS", 940.0), ("PORTO", "VISA", 760.0),
    ]


def test_dimensions_and_views(spark, golden):
    assert _set(golden.customers) == [("ANA",), ("BO",), ("CY",), ("DI",)]
    assert golden.accounts.count() == 12
    assert spark.sql("SELECT count(*) FROM transactions").first()[0] == 12
    assert spark.sql("SELECT count(*) FROM customers").first()[0] == 4


def test_dirty_lines(spark, tmp_path):
    rows = lines_rows({"d.csv": DIRTY_ROWS})
    parsed = parse_lines(spark.createDataFrame(rows, LINES_DDL))
    got = {r.line_no: r for r in parsed.collect()}
    assert 2 not in got and 3 not in got  # repeated header and blank line
    assert got[4].customer == "LEE, JO" and got[4].valid
    assert not got[5].valid and "amount" in got[5].reason
    assert not got[6].valid
    assert not got[7].valid and "time" in got[7].reason
    assert got[8].valid and got[8].account == 5002 and got[8].description is None and got[8].category == "NNN"
    assert got[9].valid and got[9].customer is None and got[9].category == "OCIO"
    assert not got[10].valid
    assert not got[11].valid and "latitude" in got[11].reason


def test_previews_show_ten_rows(spark, tmp_path, capsys):
    rows = lines_rows({"a.csv": GOLDEN_ROWS})
    lines = spark.createDataFrame(rows, LINES_DDL)
    run_batch(spark, lines, str(tmp_path / "p"), metric_names=["top_customers", "transactions_by_city"])
    printed = capsys.readouterr().out
    assert "ANA" in printed and "MADRID" in printed

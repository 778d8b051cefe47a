"""Movements and statements of accounts, with expected rows written by hand. All payments are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from paylens.operators.movements import account_movements
from paylens.plans.batch import run_batch, statement_of_views
from tests.fixtures import GOLDEN_ROWS, HEADER

PAYMENTS = "payment_id long, ts timestamp_ntz, account long, latitude double, longitude double"


def test_movements_follow_time_then_id(spark):
    day = dt.datetime(2009, 1, 5, 12)
    rows = [
        (3, day, 7, 0.0, 0.0),
        (1, day, 7, 0.0, 90.0),
        (1, day, 7, 0.0, 90.0),
        (2, day + dt.timedelta(days=3, seconds=1, microseconds=900000), 7, 0.0, 0.0),
        (4, day + dt.timedelta(days=3, seconds=9), 7, 91.0, 0.0),
        (5, day + dt.timedelta(days=4), 7, float("nan"), 0.0),
        (6, day, 8, 10.0, 10.0),
    ]
    found = account_movements(spark.createDataFrame(rows, PAYMENTS))
    got = {r.payment_id: (r.previous_id, r.seconds, r.km) for r in found.collect()}
    assert found.columns == ["payment_id", "account", "ts", "previous_id", "seconds", "km"]
    assert got[1] == got[6] == (None, None, None)
    assert got[3] == (1, 0, pytest.approx(6371 * 3.141592653589793 / 2))
    assert got[2] == (3, 3 * 86400 + 1, 0.0)
    assert got[4] == (2, 7, None)
    assert got[5] == (4, 86400 - 9, None)
    assert len(got) == found.count() == 6


def test_movements_of_no_payments(spark):
    assert account_movements(spark.createDataFrame([], PAYMENTS)).count() == 0


def test_statement_from_another_session(spark, scratch):
    lines = [HEADER, *GOLDEN_ROWS, *GOLDEN_ROWS[:2]]
    table = spark.createDataFrame(
        [(i, "a.csv", i, line) for i, line in enumerate(lines, 1)], "line_id long, file_name string, line_no int, line string"
    )
    out = run_batch(spark, table, scratch, metric_names=[], preview=False)
    expected: dict[tuple, list] = {}
    for r in out.transactions.collect():
        expected.setdefault((r.customer, r.account), []).append((r.ts, r.amount))
    got = {(r.customer, r.account): r for r in statement_of_views(spark.newSession()).collect()}
    assert got.keys() == expected.keys()
    for pair, row in got.items():
        times, amounts = zip(*expected[pair])
        assert (row.transactions, row.first_ts, row.last_ts) == (len(times), min(times), max(times))
        assert row.total_spent == pytest.approx(sum(amounts))

"""Mending of quarantined export lines. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from paylens.plans import repair
from paylens.plans.loads import load_exports
from paylens.sources.ledger import Ledger
from tests.fixtures import GOLDEN_ROWS, LINES_DDL, lines_rows

FAULTY = {
    "2009-01-05T10:30,x,20,Visa,Ed,Lyon,1,x,45,4,Cinema": (dt.datetime(2009, 1, 5, 10, 30), 20.0, 45.0, 4.0),
    '1/3/09 7:05,x," -1,250.50",Visa,Ed,Lyon,1,x,45,4,Cinema': (dt.datetime(2009, 1, 3, 7, 5), -1250.5, 45.0, 4.0),
    "1/3/09 7:06,x,20,Visa,Ed, porto,1,x,,4,Cinema": (dt.datetime(2009, 1, 3, 7, 6), 20.0, 41.15, -8.61),
    '2009-01-05T10:30,x,"1,000,000",Visa,Ed,Porto,1,x, ,abc,Cinema': (dt.datetime(2009, 1, 5, 10, 30), 1e6, 41.15, -8.61),
    "2009-02-30T10:30,x,20,Visa,Ed,Lyon,1,x,45,4,Cinema": None,  # no such day
    '1/3/09 7:05,x,"13,00",Visa,Ed,Lyon,1,x,45,4,Cinema': None,  # not groups of three
    '1/3/09 7:05,x,"1300,000",Visa,Ed,Lyon,1,x,45,4,Cinema': None,
    "1/3/09 7:06,x,20,Visa,Ed,Nowhere,1,x,,4,Cinema": None,  # no transaction tells where the city is
    "1/3/09 7:06,x,20,Visa,Ed,,1,x,,4,Cinema": None,
    "1/3/09 7:06,x,20,Visa,Ed,Lyon,1,x,north,4,Cinema": None,
    "1/3/09 7:06,x,20,Visa,Ed,Lyon,one,x,45,4,Cinema": None,
}
ROWS = lines_rows({"a.csv": GOLDEN_ROWS, "b.csv": list(FAULTY)})


@pytest.fixture
def store(spark, scratch):
    load_exports(spark.createDataFrame(ROWS, LINES_DDL), scratch)
    return scratch


def counts(spark, store):
    return repair.all_transactions(spark, store).count(), repair.remaining_quarantine(spark, store).count()


def test_lines_that_can_be_mended_return_once(spark, store):
    assert counts(spark, store) == (12, 11)
    for _ in range(2):
        repair.repair_quarantine(spark, store)
        assert counts(spark, store) == (16, 7)
    texts = {line_id: line for line_id, _, _, line in ROWS}
    report = repair.repair_report(spark, store).collect()
    assert len(report) == len(FAULTY)
    for row in report:
        expected = FAULTY[texts[row.line_id]]
        assert row.returned == (expected is not None)
        if expected:
            assert (row.ts, row.amount) == expected[:2]
            assert (row.latitude, row.longitude) == pytest.approx(expected[2:])
            assert (row.customer, row.category, row.card_type, row.account) == ("ED", "OCIO", "VISA", 1)
        else:
            assert set(row[2:]) == {None}


def test_a_stop_leaves_every_line_where_it_was(spark, store, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(Ledger, "finish", stop)
        with pytest.raises(InterruptedError):
            repair.repair_quarantine(spark, store)
    assert counts(spark, store) == (12, 11)
    repair.repair_quarantine(spark, store)
    assert counts(spark, store) == (16, 7)

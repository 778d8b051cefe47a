"""Metrics kept up to date file by file. All rows are made up for these tests."""

from __future__ import annotations

from collections import Counter

import pytest

from paylens.plans import refresh
from paylens.plans.batch import run_batch
from paylens.sources.ledger import Ledger
from tests.fixtures import DIRTY_ROWS, GOLDEN_ROWS, LINES_DDL, lines_rows

TINY = "1/3/09 7:00,x,1e-20,Visa,Ana,Lyon,1001,x,45.76,4.84,Cinema"
FILES = {"a.csv": GOLDEN_ROWS[:6], "b.csv": [], "c.csv": GOLDEN_ROWS[4:] + DIRTY_ROWS, "d.csv": [TINY, *GOLDEN_ROWS[:2]]}


def lines_of(spark, *names):
    return spark.createDataFrame([r for r in lines_rows(FILES) if r[1] in names], LINES_DDL)


def changes(spark, store):
    return Counter(tuple(r) for r in refresh.changed_metrics(spark, store).collect())


@pytest.fixture(scope="module")
def at_once(spark, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("refresh"))
    refresh.refresh_metrics(lines_of(spark, *FILES), store)
    return store


def test_changes_are_running_values(spark, at_once):
    found = {r[:6]: r[6:] for r in changes(spark, at_once)}
    city = "transactions_by_city"
    assert found[("a.csv", city, "LYON", None, None, None)] == (3.0, None)
    assert found[("c.csv", city, "LYON", None, None, None)] == (8.0, 3.0)
    assert found[("d.csv", city, "LYON", None, None, None)] == (9.0, 8.0)
    assert found[("c.csv", "top_customers", None, None, None, None)] == (20.0, None)
    assert found[("d.csv", "top_customers", None, "ANA", None, None)] == (6750.5, 4350.5)
    assert found[("d.csv", "large_payments_by_amount", None, "ANA", None, 1200.0)] == (5.0, 3.0)
    assert not any(key[0] == "b.csv" for key in found)


def test_metrics_equal_those_of_the_batch_job(spark, at_once, scratch):
    batch = run_batch(spark, lines_of(spark, *FILES), scratch, preview=False)
    for name, expected in batch.metrics.items():
        columns = [c for c in expected.columns if c != "transaction_id"]
        stored = refresh.stored_metric(spark, at_once, name).select(columns)
        assert Counter(stored.collect()) == Counter(expected.select(columns).collect()), name


@pytest.mark.parametrize("stopped_at", ["changes", "period", "ledger"])
def test_steps_and_stops_change_nothing(spark, at_once, scratch, monkeypatch, stopped_at):
    def stop(*_):
        raise InterruptedError(stopped_at)

    refresh.refresh_metrics(lines_of(spark, "a.csv"), scratch)
    write = Ledger.write
    with monkeypatch.context() as patched:
        if stopped_at == "ledger":
            patched.setattr(Ledger, "finish", stop)
        else:
            patched.setattr(Ledger, "write", lambda self, step, name, rows: stop() if name == stopped_at else write(self, step, name, rows))
        with pytest.raises(InterruptedError):
            refresh.refresh_metrics(lines_of(spark, "a.csv", "b.csv", "c.csv"), scratch)
    refresh.refresh_metrics(lines_of(spark, "a.csv", "b.csv", "c.csv"), scratch)
    refresh.refresh_metrics(lines_of(spark, *FILES), scratch)
    refresh.refresh_metrics(lines_of(spark, *FILES), scratch)
    assert changes(spark, scratch) == changes(spark, at_once)
    for name in ("top_customers", "transactions_in_period"):
        whole, stepwise = (Counter(refresh.stored_metric(spark, s, name).collect()) for s in (at_once, scratch))
        assert whole == stepwise

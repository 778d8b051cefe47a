"""Incremental loads, the payment history and published topics: repeats, stops and late rows. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from paylens import schema
from paylens.plans import history, loads
from paylens.plans.batch import run_batch
from paylens.sources.ledger import Ledger
from paylens.sources.topic import read_published, stream_parquet, write_topic_files
from paylens.streaming import job
from tests.fixtures import DIRTY_ROWS, GOLDEN_ROWS, LINES_DDL, lines_rows

AT = dt.datetime(2009, 1, 30, 0, 0, 1)
FILES = {"a.csv": GOLDEN_ROWS[:6], "b.csv": GOLDEN_ROWS[6:] + DIRTY_ROWS, "c.csv": [], "d.csv": GOLDEN_ROWS[:2]}
REPORTS = {
    "a.csv": (7, 1, 6, 0, dt.datetime(2009, 1, 1), dt.datetime(2009, 1, 29, 23, 59)),
    "b.csv": (17, 3, 9, 5, dt.datetime(2008, 12, 31, 23, 59), dt.datetime(2009, 1, 31, 10, 0)),
    "c.csv": (1, 1, 0, 0, None, None),
    "d.csv": (3, 1, 2, 0, dt.datetime(2009, 1, 1), dt.datetime(2009, 1, 2, 6, 17)),
}


def lines_of(spark, *names):
    return spark.createDataFrame([r for r in lines_rows(FILES) if r[1] in names], LINES_DDL)


def reports(spark, store):
    return {row.file_name: tuple(row)[1:] for row in loads.load_reports(spark, store).collect()}


def messages(spark, values, first_offset=0, at=AT):
    rows = [(None, v.encode() if v else None, "payments", 0, first_offset + i, at, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schema.MESSAGES)


def test_files_are_loaded_once_in_any_order(spark, scratch):
    for names in (["d.csv", "b.csv"], ["b.csv"], ["a.csv", "b.csv", "c.csv"], ["a.csv", "b.csv", "c.csv", "d.csv"]):
        loads.load_exports(lines_of(spark, *names), scratch)
    assert reports(spark, scratch) == REPORTS
    assert loads.loaded_transactions(spark, scratch).count() == 17
    assert loads.loaded_quarantine(spark, scratch).count() == 5


@pytest.mark.parametrize("stopped_at", ["transactions", "quarantine", "ledger"])
def test_a_stop_loads_no_file_twice_and_loses_none(spark, scratch, monkeypatch, stopped_at):
    def stop(*_):
        raise InterruptedError(stopped_at)

    write = Ledger.write
    with monkeypatch.context() as patched:
        if stopped_at == "ledger":
            patched.setattr(Ledger, "finish", stop)
        else:
            patched.setattr(Ledger, "write", lambda self, step, name, rows: stop() if name == stopped_at else write(self, step, name, rows))
        with pytest.raises(InterruptedError):
            loads.load_exports(lines_of(spark, "a.csv", "b.csv"), scratch)
    assert reports(spark, scratch) == {} and loads.loaded_transactions(spark, scratch).count() == 0
    loads.load_exports(lines_of(spark, *FILES), scratch)
    assert reports(spark, scratch) == REPORTS
    assert loads.loaded_transactions(spark, scratch).count() == 17


def test_entries_are_computed_in_many_tasks_and_written_as_one_file(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "long")
    ledger = Ledger(spark, scratch, "task long")
    ledger.finish("step-1", spark.range(0, 8, 1, 4).select(task("id").alias("task")))
    assert sorted(row.task for row in ledger.entries().collect()) == [0, 0, 1, 1, 2, 2, 3, 3]
    assert len(ledger.entries().inputFiles()) == 1


def test_files_are_loaded_from_a_stream_that_restarts(spark, scratch):
    for names in (["b.csv"], ["a.csv", "d.csv"], ["c.csv"]):
        lines_of(spark, *names).coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
        arriving = stream_parquet(spark, f"{scratch}/arriving", schema.LINES, max_files_per_trigger=1)
        loads.load_stream(arriving, f"{scratch}/store", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    assert reports(spark, f"{scratch}/store") == REPORTS


def test_history_counts_every_delivery_once(spark, scratch, monkeypatch):
    topic = [GOLDEN_ROWS[1].replace("visa, ana ", "VISA,Ana"), GOLDEN_ROWS[1], None, "1/5/09 1:00,x,-0.0,Visa,New,Lyon,1,x,0,0,Rent", "n/a"]
    zero = [(99, "z.csv", 1, "head"), (100, "z.csv", 2, "1/5/09 1:00,x,0,Visa,New,Lyon,1,x,0,-0,Rent")]

    def run():
        history.add_messages(messages(spark, topic), scratch)
        history.add_lines(lines_of(spark, "a.csv", "d.csv"), scratch)
        history.add_lines(spark.createDataFrame(zero, LINES_DDL), scratch)

    run()
    with monkeypatch.context() as patched:  # a run that stops before the history is written
        patched.setattr(history, "refresh_history", None)
        run()
    history.refresh_history(spark, scratch)
    found = {(r.customer, r.ts, r.amount): (r.exported, r.streamed) for r in history.read_history(spark, scratch).collect()}
    assert found[("ANA", dt.datetime(2009, 1, 2, 6, 17), 1200.0)] == (3, 2)
    assert found[("NEW", dt.datetime(2009, 1, 5, 1, 0), 0.0)] == (1, 1)
    assert len(found) == 6 and sum(a for a, _ in found.values()) == 9 and sum(b for _, b in found.values()) == 3
    assert spark.read.parquet(f"{scratch}/invalid_messages").count() == 2
    history.add_messages(messages(spark, [GOLDEN_ROWS[0]], first_offset=9), scratch)
    history.refresh_history(spark, scratch)
    history.refresh_history(spark, scratch)
    first = history.read_history(spark, scratch).where("ts = timestamp_ntz '2009-01-01 00:00:00'").collect()
    assert [(r.exported, r.streamed) for r in first] == [(2, 1)]


def test_a_late_message_replaces_the_messages_of_its_window(spark, scratch):
    writer = job.WindowBatchWriter(
        job.StreamLayout(f"{scratch}/out"), message_format="tuple", publish=lambda m: write_topic_files(m, f"{scratch}/topics")
    )
    writer(messages(spark, [GOLDEN_ROWS[3], GOLDEN_ROWS[5]]), 0)
    writer(messages(spark, [GOLDEN_ROWS[0]], at=AT + dt.timedelta(minutes=1)), 1)
    late = messages(spark, [GOLDEN_ROWS[4]] * 2, first_offset=5)
    writer(late, 2)
    writer(late, 2)
    kept = read_published(spark, f"{scratch}/topics").where("window_start = timestamp_ntz '2009-01-30 00:00:00'").collect()
    ranked = sorted((r.position, r.value) for r in kept if r.topic == "topicoMejoresClientes")
    assert ranked == [(1, "(1500.01,BO)"), (2, "(750.5,ANA)")]
    for topic in {r.topic for r in kept}:
        places = sorted(r.position for r in kept if r.topic == topic)
        assert places == list(range(1, len(places) + 1))
    assert "topicoTransaccionesOcio" not in {r.topic for r in kept}


def test_customer_and_account_views_need_no_numbers(spark, scratch):
    for name in ("customers", "accounts"):
        spark.catalog.dropGlobalTempView(name)
    run_batch(spark, lines_of(spark, "a.csv"), scratch, [], preview=False, with_ids=False)
    assert spark.table("global_temp.customers").count() == 2 and spark.table("global_temp.accounts").count() == 6

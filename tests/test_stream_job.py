"""The stream job through a real streaming query over message files built here.

Messages are made up. Files are delivered one per micro-batch; the second
file carries a late message of the first window, so a window is split over two
micro-batches and must still be counted whole, exactly once.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paylens import schema
from paylens.sources.topic import read_topic_files
from paylens.streaming import job
from paylens.streaming.queries import OUTPUT_DDL
from tests.fixtures import GOLDEN_ROWS

T0 = dt.datetime(2009, 1, 29, 23, 0, 0)


def _message(partition: int, offset: int, seconds: float, value: str | None):
    ts = T0 + dt.timedelta(seconds=seconds)
    data = None if value is None else value.encode("utf-8")
    return (None, data, "payments", partition, offset, ts, 0)


_ARROW = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us")),
        ("timestampType", pa.int32()),
    ]
)


def _write_batches(spark, folder: str, batches: list[list[tuple]]) -> None:
    """One Parquet file per micro-batch, with increasing modification times."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        columns = list(zip(*rows))
        table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)
        pq.write_table(table, path)
        stamp = 1_000_000_000 + i * 100
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def messages():
    # Window [0, 5): golden rows 1-5 on partition 0, plus row 6 arriving late in the second file.
    # Window [5, 10): golden rows 7-12 on partition 1; a retry of row 12; a null value and a header.
    first = [_message(0, i, 0.5 + i * 0.5, GOLDEN_ROWS[i]) for i in range(5)]
    second = [_message(1, i, 5.5 + i * 0.5, GOLDEN_ROWS[6 + i]) for i in range(6)]
    second += [
        _message(0, 5, 4.9, GOLDEN_ROWS[5]),
        _message(1, 6, 8.5, GOLDEN_ROWS[11]),
        _message(1, 7, 9.0, None),
        _message(1, 8, 9.5, "date,ref,amount,card,name,city,account,branch,lat,lon,description"),
    ]
    return [first, second]


@pytest.fixture(scope="module")
def run(spark, messages, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream"))
    source = os.path.join(base, "topic")
    os.makedirs(source)
    _write_batches(spark, source, messages)
    stream = read_topic_files(spark, source, max_files_per_trigger=1)
    query = job.run_stream(
        stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True}, message_format="json"
    )
    query.awaitTermination()
    return base


def _current(spark, run, name):
    return job.read_results(spark, job.StreamLayout(f"{run}/out"), name, OUTPUT_DDL[name])


def _w(seconds: int):
    return T0 + dt.timedelta(seconds=seconds)


def test_counts_restart_per_window_and_late_rows_join_their_window(spark, run):
    got = sorted(tuple(r) for r in _current(spark, run, "transactions_by_city").collect())
    assert got == [(_w(0), "LYON", 3), (_w(0), "MADRID", 3), (_w(5), "MADRID", 3), (_w(5), "PORTO", 4)]


def test_large_payments_per_customer(spark, run):
    got = sorted(tuple(r) for r in _current(spark, run, "large_payments_by_customer").collect())
    assert got == [(_w(0), "ANA", 4), (_w(0), "BO", 1), (_w(5), "CY", 1), (_w(5), "DI", 1)]


def test_top_customers_per_window(spark, run):
    got = sorted(tuple(r) for r in _current(spark, run, "top_customers").collect())
    assert (_w(0), 4350.5, "ANA") in got and (_w(0), 1000.01, "BO") in got
    assert (_w(5), 1300.0, "DI") in got  # the retried value counts again


def test_period_history_excludes_bounds(spark, run):
    rows = {(r.window_start, r.customer): r.transactions for r in _current(spark, run, "period_history_by_customer").collect()}
    assert len(rows[(_w(0), "ANA")]) == 3  # midnight of 1 January is out
    assert (_w(5), "BO") not in rows  # midnight of 30 January is out


def test_quarantine_and_ids(spark, run):
    layout = job.StreamLayout(f"{run}/out")
    bad = spark.read.parquet(layout.quarantine).collect()
    assert sorted(r.offset for r in bad) == [7, 8]
    tx = spark.read.parquet(layout.transactions)
    assert tx.count() == 13
    ids = {r.transaction_id for r in tx.select("transaction_id").collect()}
    assert (1 << 48) + 6 in ids and len(ids) == 13


def test_replay_of_a_batch_replaces_its_output(spark, run, messages):
    layout = job.StreamLayout(f"{run}/out")
    writer = job.WindowBatchWriter(layout)
    writer(spark.createDataFrame(messages[1], schema.MESSAGES), 1)  # the same batch id again, as after a crash before the commit
    got = sorted(tuple(r) for r in _current(spark, run, "transactions_by_city").collect())
    assert (_w(5), "MADRID", 3) in got and len(got) == 4
    assert spark.read.parquet(layout.transactions).count() == 13


def test_json_messages_decode_to_rows(spark, run):
    msgs = job.read_messages(spark, job.StreamLayout(f"{run}/out"))
    city = msgs.where(F.col("topic") == "topicoTransaccionesCiudad")
    decoded = city.select(F.from_json("value", "city string, transactions long").alias("m")).select("m.*")
    assert sorted(tuple(r) for r in decoded.collect()) == [("LYON", 3), ("MADRID", 3), ("MADRID", 3), ("PORTO", 4)]


def test_restart_resumes_from_checkpoint(spark, messages, tmp_path):
    source = str(tmp_path / "topic")
    os.makedirs(source)
    _write_batches(spark, source, messages[:1])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = job.run_stream(read_topic_files(spark, source, 1), out, ck, metric_names=["transactions_by_city"],
                           trigger={"availableNow": True})
    first.awaitTermination()
    _write_batches(spark, source, messages)  # the first file again and the new one
    second = job.run_stream(read_topic_files(spark, source, 1), out, ck, metric_names=["transactions_by_city"],
                            trigger={"availableNow": True})
    second.awaitTermination()
    written = job.read_results(spark, job.StreamLayout(out), "transactions_by_city", OUTPUT_DDL["transactions_by_city"])
    got = sorted(tuple(r) for r in written.collect())
    assert got == [(_w(0), "LYON", 3), (_w(0), "MADRID", 3), (_w(5), "MADRID", 3), (_w(5), "PORTO", 4)]


def test_tuple_messages(spark, messages, tmp_path):
    source = str(tmp_path / "topic")
    os.makedirs(source)
    _write_batches(spark, source, messages)
    out = str(tmp_path / "out")
    query = job.run_stream(read_topic_files(spark, source, 1), out, str(tmp_path / "ck"),
                           metric_names=job.TUPLE_METRICS, message_format="tuple", trigger={"availableNow": True})
    query.awaitTermination()
    got = {(r.topic, r.value) for r in job.read_messages(spark, job.StreamLayout(out)).collect()}
    assert ("topicoTransaccionesCiudad", "(MADRID,3)") in got
    assert ("topicoClientesSupQuini", "(ANA,4)") in got
    assert ("topicoClienteCiudad", "((LYON,BO),2)") in got
    assert ("topicoMejoresClientes", "(4350.5,ANA)") in got
    assert ("topicoTarjetasCiudad", "((MADRID,VISA),3600.0)") in got
    assert not any(t in ("topicoTransaccionesOcio", "topicoTransaccionesUltimoMes") for t, _ in got)

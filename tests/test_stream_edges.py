"""Stream results without rows, and messages far apart. All messages are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from paylens import schema
from paylens.streaming import job
from paylens.streaming.queries import (
    encode_tuple_messages,
    quarantine_invalid_messages,
    stream_large_payments_by_customer,
    stream_leisure_transactions,
    stream_period_history_by_customer,
    stream_quarantine_counts,
    stream_transactions_by_city,
)

AT = dt.datetime(2009, 1, 30, 0, 0, 1)


def line(time: str = "2/1/09 10:00", amount: str = "20", description: str = "rent") -> bytes:
    return f"{time},r1,{amount},Visa,Ana,Porto,77,b,41.1,-8.6,{description}".encode()


def topic(spark, folder: str, values: list[tuple[bytes | None, dt.datetime]]) -> str:
    rows = [(None, value, "payments", 0, i, at, 0) for i, (value, at) in enumerate(values)]
    spark.createDataFrame(rows, schema.MESSAGES).coalesce(1).write.parquet(f"{folder}/txn_messages.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        quarantine_invalid_messages,
        stream_large_payments_by_customer,
        stream_leisure_transactions,
        stream_period_history_by_customer,
    ],
)
def test_a_result_without_rows_is_empty(spark, scratch, query):
    result = query(spark, topic(spark, scratch, [(line(), AT)]))
    assert result.columns and result.count() == 0


def test_a_topic_of_invalid_messages_has_no_windows(spark, scratch):
    tables = topic(spark, scratch, [(None, AT), (b"n/a", AT)])
    assert stream_transactions_by_city(spark, tables).count() == 0
    assert quarantine_invalid_messages(spark, tables).count() == 2


def test_publishing_a_batch_without_metric_rows_sends_nothing(spark, scratch):
    sent = []
    writer = job.WindowBatchWriter(
        job.StreamLayout(f"{scratch}/out"), ["leisure_transactions"], publish=lambda m: sent.extend(m.collect())
    )
    topic(spark, scratch, [(line(), AT)])
    writer(spark.read.schema(schema.MESSAGES).parquet(f"{scratch}/txn_messages.parquet"), 0)
    assert sent == []


def test_ranked_and_whole_record_messages_are_sent(spark, scratch):
    sent = []
    writer = job.WindowBatchWriter(
        job.StreamLayout(f"{scratch}/out"), message_format="tuple", publish=lambda m: sent.extend(m.collect())
    )
    values = [(line(amount=a, description="cinema").replace(b"Ana", name), AT) for a, name in (("9", b"Ana"), ("100", b"Eva"))]
    topic(spark, scratch, [*values, (line("1/5/09 9:00"), AT)])
    writer(spark.read.schema(schema.MESSAGES).parquet(f"{scratch}/txn_messages.parquet"), 0)
    assert [m.value for m in sent if m.topic == "topicoMejoresClientes"] == ["(100.0,EVA)", "(29.0,ANA)"]
    assert len({m.topic for m in sent}) == 6  # no payment is above 500
    assert all(m.value.startswith("{") for m in sent if m.topic == "topicoTransaccionesOcio")


def test_windows_years_apart_touch_two_hours(spark, scratch):
    later = AT.replace(year=2019)
    tables = topic(spark, scratch, [(line(), AT), (line(), later)])
    windows = sorted(r.window_start for r in stream_transactions_by_city(spark, tables).collect())
    assert windows == [AT.replace(second=0), later.replace(second=0)]
    assert encode_tuple_messages(spark, tables).count() == 8


def test_invalid_messages_are_counted_by_first_reason(spark, scratch):
    values = [None, b"", line("n/a", "abc"), line(amount="abc"), line(amount="abc"), line()]
    rows = stream_quarantine_counts(spark, topic(spark, scratch, [(value, AT) for value in values])).collect()
    assert {r.reason: r.messages for r in rows} == {"value": 1, "time": 2, "amount": 2}
    assert {r.window_start for r in rows} == {AT.replace(second=0)}

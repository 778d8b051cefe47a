"""Stream queries without a SQL statement, checked by laws, round trips and brute force."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paylens.streaming import queries as stream
from tests.oracle import duck_rows


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_every_message_is_a_transaction_or_quarantined_once(spark, tables):
    tx = stream.stream_job(spark, tables).select("transaction_id")
    bad = stream.quarantine_invalid_messages(spark, tables)
    assert bad.where("reason IS NULL OR reason = ''").count() == 0
    bad_ids = bad.select((F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias("transaction_id"))
    total = spark.read.parquet(os.path.join(tables, "txn_messages.parquet")).count()
    both = tx.unionByName(bad_ids)
    assert both.count() == total
    assert both.distinct().count() == total


def test_json_messages_round_trip_to_metric_rows(spark, tables):
    msgs = stream.encode_json_messages(spark, tables)
    city = msgs.where(F.col("topic") == "topicoTransaccionesCiudad").select(
        F.from_json("value", "window_start timestamp_ntz, city string, transactions long").alias("m")
    )
    decoded = _sorted(tuple(r) for r in city.select("m.*").collect())
    _, expected = duck_rows(tables, stream.STREAM_TRANSACTIONS_BY_CITY_SQL)
    assert decoded == _sorted(expected)
    window_cols = msgs.where(F.col("topic") == "topicoMejoresClientes").select(
        F.from_json("value", "window_start timestamp_ntz, total_spent double, customer string").alias("m")
    )
    spend = _sorted(tuple(r) for r in window_cols.select("m.*").collect())
    _, expected = duck_rows(tables, stream.STREAM_TOP_CUSTOMERS_SQL)
    assert spend == _sorted(expected)


def _java(x: float) -> str:
    r = repr(x)
    if 1e-3 <= abs(x) < 1e7:
        return r if "." in r else r + ".0"
    sign, digits, exponent = Decimal(r).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    return ("-" if sign else "") + text[0] + "." + (text[1:] or "0") + "E" + str(exponent + len(digits) - 1)


def _text(v) -> str:
    return "null" if v is None else v


def test_tuple_messages_match_brute_force_rendering(spark, tables):
    got = _sorted((r.window_start, r.topic, r.value) for r in stream.encode_tuple_messages(spark, tables).collect())
    expected = []
    for w, city, n in duck_rows(tables, stream.STREAM_TRANSACTIONS_BY_CITY_SQL)[1]:
        expected.append((w, "topicoTransaccionesCiudad", f"({_text(city)},{n})"))
    for w, customer, n in duck_rows(tables, stream.STREAM_LARGE_PAYMENTS_BY_CUSTOMER_SQL)[1]:
        expected.append((w, "topicoClientesSupQuini", f"({_text(customer)},{n})"))
    for w, city, customer, n in duck_rows(tables, stream.STREAM_CUSTOMER_ACTIVITY_BY_CITY_SQL)[1]:
        expected.append((w, "topicoClienteCiudad", f"(({_text(city)},{_text(customer)}),{n})"))
    for w, total, customer in duck_rows(tables, stream.STREAM_TOP_CUSTOMERS_SQL)[1]:
        expected.append((w, "topicoMejoresClientes", f"({_java(total)},{_text(customer)})"))
    for w, city, card, total in duck_rows(tables, stream.STREAM_CARD_SPEND_BY_CITY_SQL)[1]:
        expected.append((w, "topicoTarjetasCiudad", f"(({_text(city)},{_text(card)}),{_java(total)})"))
    assert got == _sorted(expected)

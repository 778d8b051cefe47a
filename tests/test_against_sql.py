"""Each query against its SQL statement run by DuckDB over the same tables.

Runs at sf0.01 and on the small odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from paylens.plans import batch, gaps, history, lines, loads, payments, refresh, repair
from paylens.streaming import queries as stream
from tests.oracle import assert_same

CASES = [
    (payments.transactions_by_city, payments.TRANSACTIONS_BY_CITY_SQL),
    (payments.large_payments_by_amount, payments.LARGE_PAYMENTS_BY_AMOUNT_SQL),
    (payments.large_payments_by_customer, payments.LARGE_PAYMENTS_BY_CUSTOMER_SQL),
    (payments.customer_activity_by_city, payments.CUSTOMER_ACTIVITY_BY_CITY_SQL),
    (payments.leisure_transactions, payments.LEISURE_TRANSACTIONS_SQL),
    (payments.transactions_in_period, payments.TRANSACTIONS_IN_PERIOD_SQL),
    (payments.top_customers, payments.TOP_CUSTOMERS_SQL),
    (payments.top_ten_customers, payments.TOP_TEN_CUSTOMERS_SQL),
    (payments.card_spend_by_city, payments.CARD_SPEND_BY_CITY_SQL),
    (payments.period_history_by_customer, payments.PERIOD_HISTORY_BY_CUSTOMER_SQL),
    (payments.category_totals, payments.CATEGORY_TOTALS_SQL),
    (payments.categorize_descriptions, payments.CATEGORIZE_DESCRIPTIONS_SQL),
    (payments.nest_location_query, payments.NEST_LOCATION_SQL),
    (payments.normalize_text_query, payments.NORMALIZE_TEXT_SQL),
    (payments.number_transactions, payments.NUMBER_TRANSACTIONS_SQL),
    (payments.distinct_customers, payments.DISTINCT_CUSTOMERS_SQL),
    (payments.customer_accounts, payments.CUSTOMER_ACCOUNTS_SQL),
    (payments.join_customer_dimension, payments.JOIN_CUSTOMER_DIMENSION_SQL),
    (lines.split_csv_fields_query, lines.SPLIT_CSV_FIELDS_SQL),
    (lines.drop_header_lines_query, lines.DROP_HEADER_LINES_SQL),
    (lines.parse_timestamps, lines.PARSE_TIMESTAMPS_SQL),
    (lines.validate_numbers, lines.VALIDATE_NUMBERS_SQL),
    (batch.batch_job, batch.BATCH_JOB_SQL),
    (batch.batch_transactions_by_city, batch.BATCH_TRANSACTIONS_BY_CITY_SQL),
    (batch.batch_large_payments_by_amount, batch.BATCH_LARGE_PAYMENTS_BY_AMOUNT_SQL),
    (batch.batch_customer_activity_by_city, batch.BATCH_CUSTOMER_ACTIVITY_BY_CITY_SQL),
    (batch.batch_leisure_transactions, batch.BATCH_LEISURE_TRANSACTIONS_SQL),
    (batch.batch_transactions_in_period, batch.BATCH_TRANSACTIONS_IN_PERIOD_SQL),
    (batch.batch_top_customers, batch.BATCH_TOP_CUSTOMERS_SQL),
    (batch.batch_card_spend_by_city, batch.BATCH_CARD_SPEND_BY_CITY_SQL),
    (batch.batch_customers, batch.BATCH_CUSTOMERS_SQL),
    (batch.batch_accounts, batch.BATCH_ACCOUNTS_SQL),
    (gaps.category_gaps, gaps.CATEGORY_GAPS_SQL),
    (loads.load_exports_job, loads.LOAD_REPORTS_SQL),
    (history.payment_history_job, history.PAYMENT_HISTORY_SQL),
    (refresh.refresh_metrics_job, refresh.METRIC_CHANGES_SQL),
    (repair.repair_quarantine_job, repair.REPAIR_REPORT_SQL),
    (stream.read_topic_messages, stream.READ_TOPIC_MESSAGES_SQL),
    (stream.stream_transaction_ids, stream.STREAM_TRANSACTION_IDS_SQL),
    (stream.stream_job, stream.STREAM_JOB_SQL),
    (stream.stream_transactions_by_city, stream.STREAM_TRANSACTIONS_BY_CITY_SQL),
    (stream.stream_large_payments_by_customer, stream.STREAM_LARGE_PAYMENTS_BY_CUSTOMER_SQL),
    (stream.stream_customer_activity_by_city, stream.STREAM_CUSTOMER_ACTIVITY_BY_CITY_SQL),
    (stream.stream_leisure_transactions, stream.STREAM_LEISURE_TRANSACTIONS_SQL),
    (stream.stream_top_customers, stream.STREAM_TOP_CUSTOMERS_SQL),
    (stream.stream_card_spend_by_city, stream.STREAM_CARD_SPEND_BY_CITY_SQL),
    (stream.stream_period_history_by_customer, stream.STREAM_PERIOD_HISTORY_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    with contextlib.redirect_stdout(io.StringIO()):
        df = query(spark, tables)
    assert_same(df, tables, sql)


def test_quarantine_matches_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    df = lines.quarantine_invalid_lines(spark, tables)
    assert df.where("reason IS NULL OR reason = ''").count() == 0
    assert_same(df.drop("reason"), tables, lines.QUARANTINED_LINES_SQL)


def test_every_data_line_is_valid_or_quarantined(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    data = lines.drop_header_lines_query(spark, tables).count()
    quarantined = lines.quarantine_invalid_lines(spark, tables).count()
    with contextlib.redirect_stdout(io.StringIO()):
        tx = batch.batch_job(spark, tables).count()
    assert data == quarantined + tx


def test_top_customers_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = payments.top_customers(spark, tables).collect()
    keys = [(-r.total_spent, (r.customer is not None, r.customer or "")) for r in rows]
    assert keys == sorted(keys)
    ten = payments.top_ten_customers(spark, tables).collect()
    assert [tuple(r) for r in ten] == [tuple(r) for r in rows[:10]]

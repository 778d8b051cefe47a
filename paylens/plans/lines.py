"""Queries over the lines of exported CSV files: the ingestion steps one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schema
from paylens.functions.numbers import parse_account, parse_decimal
from paylens.functions.times import parse_time
from paylens.operators.lines import (
    drop_header_lines,
    is_blank,
    parse_lines,
    quarantine_lines,
    split_csv_fields,
)
from paylens.sources.tables import read_lines


def drop_header_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines only: blank lines and every copy of a file's header removed."""
    return drop_header_lines(read_lines(spark, tables_dir)).select("line_id", "file_name", "line_no", "line")


def split_csv_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eleven CSV fields of every non-blank line, headers included."""
    lines = read_lines(spark, tables_dir)
    kept = lines.where(F.col("line").isNotNull() & ~is_blank(F.col("line")))
    return split_csv_fields(kept)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 0 of every data line and the minute timestamp it leniently parses to."""
    fields = split_csv_fields(drop_header_lines(read_lines(spark, tables_dir)), keep=("line_id",))
    return fields.select("line_id", F.col(schema.TIME_FIELD).alias("raw_time"), parse_time(schema.TIME_FIELD).alias("ts"))


def validate_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, account and coordinates of every data line as numbers, and its validity."""
    fields = split_csv_fields(drop_header_lines(read_lines(spark, tables_dir)), keep=("line_id",))
    typed = fields.select(
        "line_id",
        parse_decimal(schema.AMOUNT_FIELD).alias("amount"),
        parse_account(schema.ACCOUNT_FIELD).alias("account"),
        parse_decimal(schema.LATITUDE_FIELD).alias("latitude"),
        parse_decimal(schema.LONGITUDE_FIELD).alias("longitude"),
        parse_time(schema.TIME_FIELD).alias("_ts"),
    )
    valid = F.col("_ts").isNotNull()
    for column in ("amount", "account", "latitude", "longitude"):
        valid = valid & F.col(column).isNotNull()
    return typed.select("line_id", "amount", "account", "latitude", "longitude", valid.alias("valid"))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that fail parsing or validation, with file, line number and reason."""
    return quarantine_lines(parse_lines(read_lines(spark, tables_dir)))


# --- The same steps stated in SQL over a ``txn_lines`` view, to check the plans above. ---

_FIELD_LIST = (
    "list_transform(regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda x: nullif(CASE WHEN length(x) >= 2 AND x[1] = '\"' AND x[-1] = '\"' "
    "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END, ''))"
)
_NON_BLANK = (
    "SELECT * FROM txn_lines WHERE line IS NOT NULL "
    "AND regexp_replace(line, '[\\x00-\\x20]', '', 'g') <> ''"
)
_FIELDS = ", ".join(f"fs[{i + 1}] AS f{i}" for i in range(11))
_SPLIT = f"SELECT line_id, file_name, line_no, line, {_FIELDS} FROM (SELECT *, {_FIELD_LIST} AS fs FROM nb)"
_DATA = (
    f"WITH nb AS ({_NON_BLANK}), sp AS ({_SPLIT}), "
    "hd AS (SELECT DISTINCT file_name, line FROM txn_lines WHERE line_no = 1), "
    "dl AS (SELECT * FROM sp WHERE NOT EXISTS "
    "(SELECT 1 FROM hd WHERE hd.file_name = sp.file_name AND hd.line = sp.line)) "
)
_TIME_RE = "'^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{4}|\\d{2})\\s+(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$'"


def _num(field: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({field}), '[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?') "
        f"AND isfinite(TRY_CAST(trim({field}) AS DOUBLE)) THEN TRY_CAST(trim({field}) AS DOUBLE) END)"
    )


_TS = (
    "(CASE WHEN regexp_matches(f0, {re}) AND (regexp_extract(f0, {re}, 6) = '' "
    "OR CAST(regexp_extract(f0, {re}, 6) AS INT) < 60) THEN try_strptime("
    "printf('%04d-%02d-%02d %02d:%02d', "
    "CASE WHEN length(regexp_extract(f0, {re}, 3)) = 2 THEN "
    "CASE WHEN CAST(regexp_extract(f0, {re}, 3) AS INT) < 50 THEN 2000 ELSE 1900 END ELSE 0 END "
    "+ CAST(regexp_extract(f0, {re}, 3) AS INT), "
    "CAST(regexp_extract(f0, {re}, 1) AS INT), CAST(regexp_extract(f0, {re}, 2) AS INT), "
    "CAST(regexp_extract(f0, {re}, 4) AS INT), CAST(regexp_extract(f0, {re}, 5) AS INT)), "
    "'%Y-%m-%d %H:%M') END)"
).format(re=_TIME_RE)
_ACCOUNT = (
    "(CASE WHEN regexp_full_match(trim(f6), '[+-]?\\d+') THEN TRY_CAST(trim(f6) AS BIGINT) END)"
)
_TEXT = ", ".join(
    f"nullif(upper(regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '') AS {c}"
    for f, c in (("f4", "customer"), ("f10", "description"), ("f3", "card_type"), ("f5", "city"))
)
_CATEGORY_SQL = (
    "CASE WHEN description IN ('CAR INSURACE', 'HOME INSURANCE', 'LIFE INSURANCE') THEN 'SEGUROS' "
    "WHEN description IN ('CINEMA', 'RESTAURANT', 'SHOPPING MALL', 'SPORTS') THEN 'OCIO' "
    "WHEN description IN ('LEASING', 'RENT') THEN 'ARRENDAMIENTO' ELSE 'NNN' END"
)


def typed_fields_sql(source: str, keep: str) -> str:
    """CTEs ``ty`` and ``va``: typed, normalised fields and validity of a relation with f0..f10."""
    return (
        f"ty AS (SELECT {keep}, f0, {_TS} AS ts, {_num('f2')} AS amount, {_ACCOUNT} AS account, "
        f"{_num('f8')} AS latitude, {_num('f9')} AS longitude, {_TEXT} FROM {source}), "
        f"va AS (SELECT *, {_CATEGORY_SQL} AS category, (ts IS NOT NULL AND amount IS NOT NULL "
        "AND account IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS valid FROM ty) "
    )


def split_fields_sql(source: str) -> str:
    """SELECT of a relation's columns plus f0..f10 split from its ``line`` column."""
    return f"SELECT *, {_FIELDS} FROM (SELECT *, {_FIELD_LIST} AS fs FROM {source})"


TYPED_LINES_SQL = _DATA + ", " + typed_fields_sql("dl", "line_id, file_name, line_no, line")

SPLIT_CSV_FIELDS_SQL = (
    f"WITH nb AS ({_NON_BLANK}), sp AS ({_SPLIT}) "
    "SELECT line_id, file_name, line_no, " + ", ".join(f"f{i}" for i in range(11)) + " FROM sp"
)
DROP_HEADER_LINES_SQL = _DATA + "SELECT line_id, file_name, line_no, line FROM dl"
PARSE_TIMESTAMPS_SQL = TYPED_LINES_SQL + "SELECT line_id, f0 AS raw_time, ts FROM va"
VALIDATE_NUMBERS_SQL = TYPED_LINES_SQL + "SELECT line_id, amount, account, latitude, longitude, valid FROM va"
# The reason text is free, so the check compares everything else.
QUARANTINED_LINES_SQL = TYPED_LINES_SQL + "SELECT line_id, file_name, line_no, line FROM va WHERE NOT valid"

# Valid lines as typed, categorised, numbered transactions (the batch job's table).
BATCH_TRANSACTIONS_SQL = (
    TYPED_LINES_SQL
    + ", tx AS (SELECT row_number() OVER (ORDER BY ts NULLS FIRST, customer NULLS FIRST, "
    "amount NULLS FIRST, description NULLS FIRST, card_type NULLS FIRST, account NULLS FIRST, "
    "latitude NULLS FIRST, longitude NULLS FIRST, city NULLS FIRST) AS transaction_id, ts, customer, amount, "
    "description, category, card_type, account, "
    "struct_pack(latitude := latitude, longitude := longitude, city := city, country := 'N/A') AS location "
    "FROM va WHERE valid) "
)

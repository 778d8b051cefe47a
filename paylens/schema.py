"""Schemas of the inputs and of the typed transaction record."""

from pyspark.sql import types as T

# Lines of exported CSV files, one row per physical line.
LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed landing table of card payments.
PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("customer", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("account", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
    ]
)

# Records of the payments topic, with the columns a Kafka source yields.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The eleven positional fields of an export line, all text.
RAW_FIELD_COUNT = 11
RAW_FIELDS = [f"f{i}" for i in range(RAW_FIELD_COUNT)]
RAW_DDL = ", ".join(f"{name} STRING" for name in RAW_FIELDS)

# Field positions that carry data; fields 1 (reference code) and 7 (branch) are never read.
TIME_FIELD = "f0"
AMOUNT_FIELD = "f2"
CARD_FIELD = "f3"
CUSTOMER_FIELD = "f4"
CITY_FIELD = "f5"
ACCOUNT_FIELD = "f6"
LATITUDE_FIELD = "f8"
LONGITUDE_FIELD = "f9"
DESCRIPTION_FIELD = "f10"

LOCATION = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Column order of the typed transaction record (without the id).
TRANSACTION_COLUMNS = [
    "ts",
    "customer",
    "amount",
    "description",
    "category",
    "card_type",
    "account",
    "location",
]

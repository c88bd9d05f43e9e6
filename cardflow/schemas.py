"""Schemas of the tables the jobs read and write, and the wire-name mapping."""

from pyspark.sql import types as T

# Wire names of a transaction record, in wire order, with the engine's names.
WIRE_FIELDS = [
    ("User", "user_id"),
    ("Card", "card_id"),
    ("Year", "year"),
    ("Month", "month"),
    ("Day", "day"),
    ("Time", "time"),
    ("Amount", "amount"),
    ("Use Chip", "use_chip"),
    ("Merchant Name", "merchant_name"),
    ("Merchant City", "merchant_city"),
    ("Merchant State", "merchant_state"),
    ("Zip", "zip"),
    ("MCC", "mcc"),
    ("Errors?", "errors"),
    ("Is Fraud?", "is_fraud_label"),
]
RECORD_COLUMNS = [name for _, name in WIRE_FIELDS]

# A transaction is the same purchase when these columns agree (nulls equal).
BUSINESS_KEY = ["user_id", "card_id", "txn_date", "txn_time", "amount_usd", "merchant_name"]

# Day-partition columns of the lake: copies of the year, month and day text.
DAY_PARTITIONS = ["p_year", "p_month", "p_day"]

DEFAULT_RATE = 25000

TXN_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

RATE_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

RATE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("xml", T.StringType()),
    T.StructField("html", T.StringType()),
])

CARD_HISTORY = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_COLUMNS])

# Columns of a cleaned transaction, in output order.
CURATED_COLUMNS = [
    "seq", "ingest_ts", "user_id", "card_id", "txn_date", "txn_time", "year", "month", "day",
    "merchant_name", "merchant_city", "merchant_state", "zip", "amount_usd",
    "is_fraud_label", "is_fraud_flag", "event_ts",
]

# Columns of a converted lake row, in output order.
LAKE_ROW_COLUMNS = [
    "user_id", "card_id", "txn_date", "txn_time", "year", "month", "day",
    "merchant_name", "merchant_city", "merchant_state", "zip", "amount_usd",
    "is_fraud_label", "is_fraud_flag", "exchange_rate", "amount_vnd", "event_ts",
]

LAKE_TXNS = T.StructType(
    [T.StructField(c, T.StringType()) for c in [
        "user_id", "card_id", "txn_date", "txn_time", "year", "month", "day",
        "merchant_name", "merchant_city", "merchant_state", "zip"]]
    + [
        T.StructField("amount_usd", T.DecimalType(18, 2)),
        T.StructField("is_fraud_label", T.StringType()),
        T.StructField("is_fraud_flag", T.IntegerType()),
        T.StructField("exchange_rate", T.DecimalType(18, 4)),
        T.StructField("amount_vnd", T.DecimalType(37, 6)),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("p_year", T.StringType()),
        T.StructField("p_month", T.StringType()),
        T.StructField("p_day", T.StringType()),
    ]
)

# In a folder that holds several batches of a lake, the batch of each row; its folder has the latest one's number.
OWN_BATCH = T.StructField("own_batch", T.LongType())

TABLE_SCHEMAS = {
    "txn_messages": TXN_MESSAGES,
    "rate_messages": RATE_MESSAGES,
    "rate_polls": RATE_POLLS,
    "card_history": CARD_HISTORY,
    "lake_txns": LAKE_TXNS,
}

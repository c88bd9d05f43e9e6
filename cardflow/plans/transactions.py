"""Jobs over the transaction stream table: decoding, cleaning, conversion, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.cleaning import event_time, parse_amount
from cardflow.operators import audits, messages, rates
from cardflow.operators.curate import curate, dedupe_transactions as keep_first_per_key
from cardflow.schemas import CURATED_COLUMNS
from cardflow.session import run_dir
from cardflow.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate(messages.decode_transactions(_messages(spark, data_dir))).select(*CURATED_COLUMNS)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.valid_quotes(read_table(spark, data_dir, "rate_messages"))


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable message as the 15 text fields of a transaction, with its arrival position."""
    return messages.decode_transactions(_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable messages with the reason, written to their own rejects table."""
    rejects = messages.quarantine_messages(_messages(spark, data_dir))
    path = f"{run_dir(spark, 'quarantine')}/rejects"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def curate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each readable message cleaned: signed USD amount, date text, fraud flag, event time."""
    return _curated(spark, data_dir)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per business key: the earliest to arrive."""
    return keep_first_per_key(_curated(spark, data_dir))


def convert_at_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row converted at the latest valid USD quote (25000 when none)."""
    out = rates.convert_at_latest(_curated(spark, data_dir), _quotes(spark, data_dir))
    return out.select("seq", "amount_usd", "exchange_rate", "amount_vnd")


def convert_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row converted at the USD rate current when the purchase happened."""
    out = rates.convert_as_of(_curated(spark, data_dir), _quotes(spark, data_dir), on="event_ts")
    return out.select("seq", "amount_usd", "exchange_rate", "amount_vnd", "event_ts")


def convert_as_of_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row converted at the USD rate known when its message arrived."""
    out = rates.convert_as_of(_curated(spark, data_dir), _quotes(spark, data_dir), on="ingest_ts")
    return out.select("seq", "amount_usd", "exchange_rate", "amount_vnd", "ingest_ts")


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late transactions arrive after they happened, per arrival day."""
    return audits.late_arrivals(_curated(spark, data_dir))


def repeated_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys that arrived more than once, with copies and distinct payloads."""
    decoded = messages.decode_transactions(_messages(spark, data_dir), keep=("seq", "ingest_ts", "value"))
    out = audits.repeated_keys(curate(decoded, passthrough=("value",)))
    return out.select(
        "user_id", "card_id", "txn_date", "txn_time", "amount_usd", "merchant_name",
        "copies", "first_seq", "last_seq", "variants",
    )


def field_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wire field: readable messages missing it, blank, or filled; plus parse failures."""
    decoded = messages.decode_transactions(_messages(spark, data_dir))
    enriched = decoded.withColumns({
        "amount_usd": parse_amount("amount"),
        "event_ts": event_time("year", "month", "day", "time"),
    })
    return audits.field_fill_counts(enriched)


def stream_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message positions written to the lake, missing from it, or only in it."""
    decoded = messages.decode_transactions(_messages(spark, data_dir), keep=("seq",)).select("seq")
    return audits.reconcile(decoded, read_table(spark, data_dir, "lake_txns"))


# The same decoding, cleaning and conversion stated in plain SQL over the
# ``txn_messages`` and ``rate_messages`` tables, as a cross-check.
_FIELDS_SQL = ",\n    ".join(
    f"json_extract_string(t, '$.\"{wire}\"') AS {name}"
    for wire, name in [
        ("User", "user_id"), ("Card", "card_id"), ("Year", "year"), ("Month", "month"), ("Day", "day"),
        ("Time", "time"), ("Amount", "amount"), ("Use Chip", "use_chip"), ("Merchant Name", "merchant_name"),
        ("Merchant City", "merchant_city"), ("Merchant State", "merchant_state"), ("Zip", "zip"), ("MCC", "mcc"),
        ("Errors?", "errors"), ("Is Fraud?", "is_fraud_label"),
    ]
)

DECODED_SQL = f"""
txt AS (SELECT seq, ingest_ts, value, try(decode(value)) AS t FROM txn_messages),
decoded AS (
  SELECT seq, ingest_ts, value,
    {_FIELDS_SQL}
  FROM txt
  WHERE octet_length(value) > 0 AND t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT')
"""

CURATED_SQL = f"""
{DECODED_SQL},
curated AS (
  SELECT seq, ingest_ts, value, user_id, card_id, day || '/' || month || '/' || year AS txn_date,
    time AS txn_time, year, month, day, merchant_name, merchant_city, merchant_state, zip,
    CASE WHEN regexp_matches(a, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN try_cast(round(a::DECIMAL(38,18), 2) AS DECIMAL(18,2))
    END AS amount_usd,
    is_fraud_label, CASE WHEN is_fraud_label = 'Yes' THEN 1 ELSE 0 END AS is_fraud_flag,
    CASE WHEN regexp_matches(time, '^[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?$') THEN try(make_timestamp(
      try_cast(year AS BIGINT), try_cast(month AS BIGINT), try_cast(day AS BIGINT),
      split_part(time, ':', 1)::BIGINT, split_part(time, ':', 2)::BIGINT, 0)) END AS event_ts,
    amount, mcc, use_chip, errors
  FROM (SELECT *, regexp_replace(replace(amount, '$', ''), '^\\s+|\\s+$', '', 'g') AS a FROM decoded))
"""

CURATED_COLUMNS_SQL = (
    "seq, ingest_ts, user_id, card_id, txn_date, txn_time, year, month, day, merchant_name, merchant_city, "
    "merchant_state, zip, amount_usd, is_fraud_label, is_fraud_flag, event_ts"
)

DECODE_TRANSACTION_MESSAGES_SQL = f"""
WITH {DECODED_SQL}
SELECT seq, ingest_ts, user_id, card_id, year, month, day, time, amount, use_chip, merchant_name, merchant_city,
       merchant_state, zip, mcc, errors, is_fraud_label FROM decoded
"""

CURATE_TRANSACTION_ROWS_SQL = f"WITH {CURATED_SQL} SELECT {CURATED_COLUMNS_SQL} FROM curated"

DEDUPE_TRANSACTIONS_SQL = f"""
WITH {CURATED_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, card_id, txn_date, txn_time, amount_usd, merchant_name
                               ORDER BY seq) AS rn FROM curated) WHERE rn = 1
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
WITH {CURATED_SQL},
l AS (SELECT ingest_ts, epoch_us(ingest_ts) - epoch_us(event_ts) AS lag FROM curated WHERE event_ts IS NOT NULL)
SELECT ingest_ts::DATE AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag > 3600000000)::BIGINT AS late_hour,
       count(*) FILTER (WHERE lag > 86400000000)::BIGINT AS late_day,
       count(*) FILTER (WHERE lag > 365 * 86400000000)::BIGINT AS late_year,
       (max(lag) / 3600000000.0)::DOUBLE AS max_lag_hours
FROM l GROUP BY 1
"""

REPEATED_TRANSACTIONS_REPORT_SQL = f"""
WITH {CURATED_SQL}
SELECT user_id, card_id, txn_date, txn_time, amount_usd, merchant_name, count(*)::BIGINT AS copies,
       min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT value)::BIGINT AS variants
FROM curated GROUP BY user_id, card_id, txn_date, txn_time, amount_usd, merchant_name HAVING count(*) >= 2
"""

STREAM_LAKE_RECONCILIATION_SQL = f"""
WITH {DECODED_SQL},
s AS (SELECT DISTINCT seq FROM decoded),
l AS (SELECT DISTINCT seq FROM lake_txns WHERE seq IS NOT NULL)
SELECT 'in_both' AS status, (SELECT count(*) FROM s JOIN l USING (seq))::BIGINT AS seqs
UNION ALL SELECT 'stream_only', (SELECT count(*) FROM s ANTI JOIN l USING (seq))::BIGINT
UNION ALL SELECT 'lake_only', (SELECT count(*) FROM l ANTI JOIN s USING (seq))::BIGINT
"""

VALID_QUOTES_SQL = """
rtxt AS (SELECT seq, ingest_ts, try(decode(value)) AS t FROM rate_messages),
robj AS (SELECT * FROM rtxt WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'),
rparsed AS (
  SELECT seq, ingest_ts, coalesce(json_extract_string(t, '$.currency'), 'USD') AS currency,
    CASE WHEN json_type(t, '$.rate') IS NULL THEN '25000' ELSE json_extract_string(t, '$.rate') END AS rate_text,
    json_extract_string(t, '$.timestamp') AS ts_text
  FROM robj),
quotes AS (
  SELECT seq, ingest_ts, currency,
    try_cast(round(rate_text::DECIMAL(38,18), 4) AS DECIMAL(18,4)) AS rate,
    try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) AS quote_ts
  FROM rparsed
  WHERE regexp_matches(rate_text, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND try_cast(round(rate_text::DECIMAL(38,18), 4) AS DECIMAL(18,4)) > 0)
"""

CONVERT_AT_LATEST_RATE_SQL = f"""
WITH {CURATED_SQL}, {VALID_QUOTES_SQL},
r AS (SELECT coalesce((SELECT arg_max(rate, seq) FROM quotes WHERE currency = 'USD'), 25000)::DECIMAL(18,4) AS rate)
SELECT seq, amount_usd, r.rate AS exchange_rate, (amount_usd * r.rate)::DECIMAL(37,6) AS amount_vnd
FROM curated, r
"""

CONVERT_AS_OF_EVENT_TIME_SQL = f"""
WITH {CURATED_SQL}, {VALID_QUOTES_SQL},
usd AS (SELECT * FROM quotes WHERE currency = 'USD'),
m AS (SELECT c.seq, c.amount_usd, c.event_ts,
        (SELECT u.rate FROM usd u WHERE u.ingest_ts <= c.event_ts ORDER BY u.ingest_ts DESC, u.seq DESC LIMIT 1) AS r
      FROM curated c)
SELECT seq, amount_usd, coalesce(r, 25000)::DECIMAL(18,4) AS exchange_rate,
       (amount_usd * coalesce(r, 25000)::DECIMAL(18,4))::DECIMAL(37,6) AS amount_vnd, event_ts
FROM m
"""

CONVERT_AS_OF_ARRIVAL_TIME_SQL = f"""
WITH {CURATED_SQL}, {VALID_QUOTES_SQL},
usd AS (SELECT * FROM quotes WHERE currency = 'USD'),
m AS (SELECT c.seq, c.amount_usd, c.ingest_ts,
        (SELECT u.rate FROM usd u WHERE u.ingest_ts <= c.ingest_ts ORDER BY u.seq DESC LIMIT 1) AS r
      FROM curated c)
SELECT seq, amount_usd, coalesce(r, 25000)::DECIMAL(18,4) AS exchange_rate,
       (amount_usd * coalesce(r, 25000)::DECIMAL(18,4))::DECIMAL(37,6) AS amount_vnd, ingest_ts
FROM m
"""

QUARANTINE_BAD_MESSAGES_SQL = """
WITH t AS (SELECT seq, ingest_ts, value, try(decode(value)) AS txt FROM txn_messages)
SELECT seq, ingest_ts, value,
       CASE WHEN octet_length(value) = 0 THEN 'empty' WHEN txt IS NULL THEN 'not_utf8' ELSE 'not_object' END AS reason
FROM t
WHERE octet_length(value) = 0 OR txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT'
"""

_FILL_FIELDS = [
    ("User", "user_id"), ("Card", "card_id"), ("Year", "year"), ("Month", "month"), ("Day", "day"),
    ("Time", "txn_time"), ("Amount", "amount"), ("Use Chip", "use_chip"), ("Merchant Name", "merchant_name"),
    ("Merchant City", "merchant_city"), ("Merchant State", "merchant_state"), ("Zip", "zip"), ("MCC", "mcc"),
    ("Errors?", "errors"), ("Is Fraud?", "is_fraud_label"),
]

FIELD_FILL_COUNTS_SQL = f"""
WITH {CURATED_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{wire}' AS field, count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS missing, "
    f"count(*) FILTER (WHERE regexp_matches({name}, '^\\s*$'))::BIGINT AS blank, "
    f"count(*) FILTER (WHERE NOT regexp_matches({name}, '^\\s*$'))::BIGINT AS filled FROM curated"
    for wire, name in _FILL_FIELDS
) + """
UNION ALL
SELECT 'amount_unparsed', 0, 0, count(*) FILTER (WHERE NOT regexp_matches(amount, '^\\s*$') AND amount_usd IS NULL)::BIGINT
FROM curated
UNION ALL
SELECT 'event_time_invalid', 0, 0, count(*) FILTER (WHERE NOT regexp_matches(year, '^\\s*$') AND NOT regexp_matches(month, '^\\s*$')
       AND NOT regexp_matches(day, '^\\s*$') AND NOT regexp_matches(txn_time, '^\\s*$') AND event_ts IS NULL)::BIGINT
FROM curated
"""

# Cleaned stream rows, one per business key (lowest seq), converted at the
# USD rate known on arrival: what the curation stream writes to the lake.
STREAM_ROWS_SQL = f"""
{CURATED_SQL}, {VALID_QUOTES_SQL},
usd AS (SELECT * FROM quotes WHERE currency = 'USD'),
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, card_id, txn_date, txn_time, amount_usd, merchant_name
                               ORDER BY seq) AS rn FROM curated) WHERE rn = 1),
stream_rows AS (
  SELECT k.*, coalesce((SELECT u.rate FROM usd u WHERE u.ingest_ts <= k.ingest_ts ORDER BY u.seq DESC LIMIT 1),
                       25000)::DECIMAL(18,4) AS exchange_rate
  FROM kept k),
lake_rows AS (SELECT *, (amount_usd * exchange_rate)::DECIMAL(37,6) AS amount_vnd FROM stream_rows)
"""


def reject_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable messages per arrival hour and reason, to tell a broken producer from a truncating link."""
    rejects = messages.quarantine_messages(_messages(spark, data_dir), keep=("ingest_ts",))
    return rejects.groupBy(F.date_trunc("hour", "ingest_ts").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


REJECT_REASONS_BY_HOUR_SQL = f"""
WITH q AS ({QUARANTINE_BAD_MESSAGES_SQL})
SELECT date_trunc('hour', ingest_ts) AS hour_start, reason, count(*)::BIGINT AS messages FROM q GROUP BY 1, 2
"""

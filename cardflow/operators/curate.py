"""Cleaning decoded transactions and keeping one row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.cleaning import event_time, flag_fraud, format_txn_date, parse_amount
from cardflow.schemas import BUSINESS_KEY


def curate(records: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Clean decoded transactions: signed USD amount, date text, fraud flag, event time.

    Other fields keep their wire text; ``mcc``, ``use_chip`` and ``errors`` are
    dropped. ``seq`` and ``ingest_ts`` and any ``passthrough`` columns are kept
    when present.
    """
    lead = [c for c in ("seq", "ingest_ts") if c in records.columns]
    return records.select(
        *lead,
        "user_id",
        "card_id",
        format_txn_date("day", "month", "year").alias("txn_date"),
        F.col("time").alias("txn_time"),
        "year",
        "month",
        "day",
        "merchant_name",
        "merchant_city",
        "merchant_state",
        "zip",
        parse_amount("amount").alias("amount_usd"),
        "is_fraud_label",
        flag_fraud("is_fraud_label").alias("is_fraud_flag"),
        event_time("year", "month", "day", "time").alias("event_ts"),
        *passthrough,
    )


def keep_first(df: DataFrame, key: Sequence[str] = BUSINESS_KEY, order: Sequence[str | Column] = ("seq",)) -> DataFrame:
    """One row per ``key`` (nulls equal): the first by ``order`` (nulls first), with all its columns.

    Written as ``row_number() = 1`` so Spark plans a partial group limit
    before the shuffle: repeated keys are thinned on the map side and only
    referenced columns are carried.
    """
    w = Window.partitionBy(*key).orderBy(*[F.asc(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_transactions(curated: DataFrame) -> DataFrame:
    """Keep the earliest-arriving row of each business key."""
    return keep_first(curated, BUSINESS_KEY, ("seq",))


# Order that picks the kept copy of a business key in the lake: lowest seq,
# then the other columns in table order, so copies that share a seq are settled
# the same way on every run.
LAKE_KEEP_ORDER = (
    "seq", "year", "month", "day", "merchant_city", "merchant_state", "zip", "is_fraud_label",
    "is_fraud_flag", "exchange_rate", "amount_vnd", "event_ts", "batch_id", "p_year", "p_month", "p_day",
)


def lake_base_rows(lake: DataFrame) -> DataFrame:
    """Lake rows that reports count: user present, one per business key, lowest seq.

    Rows from unreadable messages (no user) and copies written by retried or
    overlapping batches are left out.
    """
    return keep_first(lake.filter(F.col("user_id").isNotNull()), BUSINESS_KEY, LAKE_KEEP_ORDER)

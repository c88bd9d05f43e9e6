"""Encoders that turn rows into stream messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.schemas import WIRE_FIELDS


def encode_transactions(records: DataFrame) -> DataFrame:
    """One unkeyed JSON message per record: the 15 wire fields as strings.

    Keys follow the wire order; a null field is sent as the empty string, as
    a CSV reader would have produced it.
    """
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(wire) for wire, name in WIRE_FIELDS]
    return records.select(F.to_json(F.struct(*fields)).cast("binary").alias("value"))


def with_rate_message(quotes: DataFrame) -> DataFrame:
    """Add ``key`` and ``value``: the quote as a message keyed by currency, ``{currency, rate, timestamp}``.

    ``quotes`` carries ``currency``, ``rate`` and ``polled_at``; the timestamp
    is written as zone-less ISO-8601 text.
    """
    body = F.struct("currency", "rate", F.date_format("polled_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"))
    return quotes.withColumns({"key": F.col("currency").cast("binary"), "value": F.to_json(body).cast("binary")})


def encode_rates(quotes: DataFrame, currency: str = "USD") -> DataFrame:
    """Rate quotes as messages; those without a ``currency`` column are of ``currency``."""
    named = quotes if "currency" in quotes.columns else quotes.withColumn("currency", F.lit(currency))
    return with_rate_message(named).select("key", "value")


def publish_messages(messages: DataFrame, path: str) -> None:
    """Append messages to a landing folder that a file stream reads.

    With the Kafka connector on the classpath the same frame can be written
    with ``messages.write.format("kafka")``; the columns already match.
    """
    messages.write.mode("append").parquet(path)

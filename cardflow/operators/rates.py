"""Exchange-rate operators: validating the changelog, current and as-of rates.

The rate changelog is small and bounded (one quote every few minutes per
currency), so per-currency windows over it are cheap. Transactions are the
big side: they are never sorted or shuffled to look up a rate. Instead the
quote history becomes half-open validity intervals, cut into hour buckets,
and each transaction joins the bucket of its own hour (an equi-join, with
the range test as a residual condition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.cleaning import NUMBER
from cardflow.functions.json_text import CORRUPT as _CORRUPT
from cardflow.functions.json_text import STRICT_JSON, is_one_object
from cardflow.schemas import DEFAULT_RATE

_RATE_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])
# Date and time without a zone.
_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"
_BUCKET_MICROS = 3600 * 1_000_000
# Largest interval table that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def valid_quotes(messages: DataFrame) -> DataFrame:
    """Decode rate messages and keep the valid quotes.

    currency: as sent, 'USD' when absent or null. rate: an absent key means
    the default 25000; a JSON number or a string holding a number gives that
    number; null, other text, NaN or infinity make the message invalid, and
    the rate must be greater than 0. Rounded half up to 4 decimals.
    quote_ts: the zone-less timestamp text, null when unreadable.
    Non-JSON messages are skipped; nothing here can fail a task.
    """
    text = F.col("value").cast("string")
    rec = F.from_json(text, _RATE_SCHEMA, STRICT_JSON)
    # The one-element explode keeps the parse in a single Generate node.
    df = messages.select("seq", "ingest_ts", text.alias("_text"), F.explode(F.array(rec)).alias("_r"))
    readable = (
        (F.length("_text") > 0)
        & F.is_valid_utf8("_text")
        & is_one_object(F.col("_text"))
        & F.col("_r").isNotNull()
        & F.col(f"_r.{_CORRUPT}").isNull()
    )
    has_rate = F.array_contains(F.json_object_keys("_text"), "rate")
    rate_text = F.when(readable & ~has_rate, F.lit(str(DEFAULT_RATE))).when(readable, F.col("_r.rate"))
    rate = F.when(rate_text.rlike(NUMBER), F.round(rate_text.try_cast("decimal(38,18)"), 4)).try_cast("decimal(18,4)")
    out = df.select(
        "seq",
        "ingest_ts",
        F.coalesce(F.col("_r.currency"), F.lit("USD")).alias("currency"),
        rate.alias("rate"),
        F.when(F.col("_r.timestamp").rlike(_LOCAL_TIME), F.try_to_timestamp(F.col("_r.timestamp"))).alias("quote_ts"),
        readable.alias("_readable"),
    )
    return out.filter(F.col("_readable") & (F.col("rate") > 0)).drop("_readable")


def latest_rates(quotes: DataFrame) -> DataFrame:
    """The quote with the greatest seq per currency (arrival order decides)."""
    latest = F.max_by(F.struct("rate", "seq", "ingest_ts", "quote_ts"), "seq")
    return quotes.groupBy("currency").agg(latest.alias("q")).select("currency", "q.*")


def validity_intervals(quotes: DataFrame) -> DataFrame:
    """One half-open interval per quote: from its arrival to the next quote's, per currency."""
    w = Window.partitionBy("currency").orderBy("seq")
    return quotes.select(
        "currency",
        "seq",
        "rate",
        F.col("ingest_ts").alias("valid_from"),
        F.lead("ingest_ts").over(w).alias("valid_to"),
    )


def asof_intervals(quotes: DataFrame, mode: str = "arrival") -> DataFrame:
    """Intervals of time over which one rate applies, per currency.

    mode 'arrival': at time t the rate is that of the greatest seq among quotes
    that arrived at or before t (what a consumer of the changelog knew).
    mode 'event': the quote with the greatest arrival time at or before t,
    ties to the greater seq.
    Empty intervals (quotes arriving together) are dropped.
    """
    w = Window.partitionBy("currency").orderBy("ingest_ts", "seq")
    if mode == "arrival":
        rate = F.max_by("rate", "seq").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    elif mode == "event":
        rate = F.col("rate")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    iv = quotes.select(
        "currency",
        rate.alias("rate"),
        F.col("ingest_ts").alias("valid_from"),
        F.lead("ingest_ts").over(w).alias("valid_to"),
    )
    return iv.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def _bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_BUCKET_MICROS)).cast("bigint")


def lookup_rate(
    df: DataFrame,
    ts_col: str,
    intervals: DataFrame,
    currency: str = "USD",
    default: int = DEFAULT_RATE,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``exchange_rate``: the rate whose interval holds ``ts_col``, else ``default``.

    Each interval is cut into hour buckets; a transaction joins the intervals
    of its own hour bucket and keeps the one containing its time. The open
    last interval is stored once, in the bucket of its start, and later times
    are clamped to that bucket. Intervals are broadcast after a size check
    (they grow with the time span, not with the transactions).
    """
    iv = intervals.filter(F.col("currency") == currency)
    start_b = _bucket(F.col("valid_from"))
    end_b = F.when(F.col("valid_to").isNull(), start_b).otherwise(
        F.floor((F.unix_micros("valid_to") - 1) / F.lit(_BUCKET_MICROS)).cast("bigint")
    )
    pieces = iv.select(
        F.explode(F.sequence(start_b, end_b)).alias("_bucket"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col("rate").alias("_rate"),
    )
    # One pass over the small interval table gives its size (checked before
    # broadcasting) and the bucket of the open last interval.
    meta = pieces.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("_to").isNull(), F.col("_bucket"))).alias("last")
    ).first()
    ts = F.col(ts_col)
    bucket = _bucket(ts) if meta["last"] is None else F.least(_bucket(ts), F.lit(meta["last"]))
    keyed = df.withColumn("_bucket", bucket)
    if meta["n"] <= max_broadcast_rows:
        pieces = F.broadcast(pieces)
    cond = (
        (keyed["_bucket"] == pieces["_bucket"])
        & (ts >= pieces["_from"])
        & (pieces["_to"].isNull() | (ts < pieces["_to"]))
    )
    joined = keyed.join(pieces, cond, "left")
    rate = F.coalesce(pieces["_rate"], F.lit(default).cast("decimal(18,4)")).cast("decimal(18,4)")
    return joined.select(*[keyed[c] for c in df.columns], rate.alias("exchange_rate"))


def with_amount_vnd(df: DataFrame) -> DataFrame:
    """amount_vnd = amount_usd * exchange_rate exactly, decimal(37,6)."""
    return df.withColumn("amount_vnd", (F.col("amount_usd") * F.col("exchange_rate")).cast("decimal(37,6)"))


def latest_rate_value(quotes: DataFrame, currency: str = "USD", default: int = DEFAULT_RATE):
    """The rate of the latest valid quote by seq, or ``default``: one value from a small table."""
    row = quotes.filter(F.col("currency") == currency).agg(F.max_by("rate", "seq").alias("r")).first()
    return row["r"] if row is not None and row["r"] is not None else default


def convert_at_latest(
    txns: DataFrame, quotes: DataFrame, currency: str = "USD", default: int = DEFAULT_RATE
) -> DataFrame:
    """Convert every row at one rate: the latest valid quote by seq, else ``default``.

    The rate is computed by a one-row aggregate over the rate changelog and
    applied as a literal, so the big side is converted in a plain projection.
    """
    rate = latest_rate_value(quotes, currency, default)
    return with_amount_vnd(txns.withColumn("exchange_rate", F.lit(rate).cast("decimal(18,4)")))


def convert_as_of(
    txns: DataFrame,
    quotes: DataFrame,
    on: str = "event_ts",
    currency: str = "USD",
    default: int = DEFAULT_RATE,
) -> DataFrame:
    """Convert each row at the rate in force at its ``on`` time.

    on='ingest_ts' gives the rate known when the message arrived (the
    repeatable form of live conversion); on='event_ts' the rate current when
    the purchase happened, for backfills.
    """
    mode = "arrival" if on == "ingest_ts" else "event"
    return with_amount_vnd(lookup_rate(txns, on, asof_intervals(quotes, mode), currency, default))


def daily_ohlc(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close and count of valid quotes per currency and arrival day."""
    return quotes.groupBy("currency", F.to_date("ingest_ts").alias("day")).agg(
        F.min_by("rate", "seq").alias("open"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.max_by("rate", "seq").alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def feed_gaps(quotes: DataFrame, gap_minutes: float = 15.0, currency: str = "USD") -> DataFrame:
    """Pairs of consecutive quotes (by seq) that arrived more than ``gap_minutes`` apart."""
    q = quotes.filter(F.col("currency") == currency)
    w = Window.partitionBy("currency").orderBy("seq")
    nxt = q.select(
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(w).alias("to_seq"),
        F.col("ingest_ts").alias("gap_start"),
        F.lead("ingest_ts").over(w).alias("gap_end"),
    )
    minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60_000_000.0)
    return (
        nxt.withColumn("gap_minutes", minutes.cast("double"))
        .filter(F.col("gap_minutes") > F.lit(float(gap_minutes)))
    )


def rate_changes(quotes: DataFrame, currency: str = "USD") -> DataFrame:
    """Every quote whose rate differs from the previous quote's (by seq)."""
    q = quotes.filter(F.col("currency") == currency)
    w = Window.partitionBy("currency").orderBy("seq")
    df = q.select("seq", "ingest_ts", F.lag("rate").over(w).alias("prev_rate"), "rate")
    pct = F.lit(100.0) * (F.col("rate") - F.col("prev_rate")).cast("double") / F.col("prev_rate").cast("double")
    return (
        df.filter(F.col("prev_rate").isNotNull() & (F.col("rate") != F.col("prev_rate")))
        .withColumn("change_pct", pct)
    )


def quotes_out_of_order(quotes: DataFrame) -> DataFrame:
    """Quotes stamped earlier than some quote that arrived before them (same currency)."""
    q = quotes.filter(F.col("quote_ts").isNotNull())
    w = Window.partitionBy("currency").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    df = q.select("seq", "currency", "quote_ts", F.max("quote_ts").over(w).alias("prior_max_ts"))
    behind = (F.unix_micros("prior_max_ts") - F.unix_micros("quote_ts")) / F.lit(60_000_000.0)
    return (
        df.filter(F.col("quote_ts") < F.col("prior_max_ts"))
        .withColumn("behind_minutes", behind.cast("double"))
    )

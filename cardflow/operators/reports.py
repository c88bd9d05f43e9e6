"""Reports over cleaned, deduplicated transactions.

Fraud rate is fraud_count / txn_count as double. Amounts are signed, so
refunds net out; sums are decimal and 0 when a group has no amount. Every
ranking breaks ties on the group key, so top-k results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.cleaning import state_or_unknown


def _sum0(c: str, dtype: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def _fraud_count() -> Column:
    return F.count(F.when(F.col("is_fraud_flag") == 1, F.lit(1))).alias("fraud_count")


def _rate(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _ranked(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` is a distributed top-k; the rank is then
    numbered over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _all_hours(spark: SparkSession) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def volume_by_hour(base: DataFrame) -> DataFrame:
    """Count, signed USD value and share of all transactions per hour 0-23."""
    spark = base.sparkSession
    per = (
        base.filter(F.col("event_ts").isNotNull())
        .groupBy(F.hour("event_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount_usd").alias("amount_usd"))
    )
    full = _all_hours(spark).join(F.broadcast(per), "hour", "left")
    total = F.sum("txn_count").over(Window.partitionBy())
    return full.select(
        "hour",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("amount_usd", F.lit(0)).cast("decimal(38,2)").alias("amount_usd"),
        F.coalesce(F.try_divide(F.col("txn_count").cast("double"), total.cast("double")), F.lit(0.0)).alias("share"),
    )


def fraud_by_hour(base: DataFrame) -> DataFrame:
    """Fraud count and rate per hour 0-23; the rate is null for an hour without rows."""
    spark = base.sparkSession
    per = (
        base.filter(F.col("event_ts").isNotNull())
        .groupBy(F.hour("event_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("txn_count"), _fraud_count())
    )
    full = _all_hours(spark).join(F.broadcast(per), "hour", "left")
    return full.select(
        "hour",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("fraud_count"),
        _rate("fraud_count", "txn_count").alias("fraud_rate"),
    )


def abnormal_volume(base: DataFrame, slot_minutes: int = 60, z: float = 2.0) -> DataFrame:
    """Non-empty time slots whose count is at least ``z`` population deviations from the mean.

    The slot table has one row per active slot (it grows with the time span,
    not with the transactions), so its mean and deviation are a window over
    that small table.
    """
    width = slot_minutes * 60 * 1_000_000
    slots = (
        base.filter(F.col("event_ts").isNotNull())
        .groupBy(F.floor(F.unix_micros("event_ts") / F.lit(width)).alias("_s"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
    everything = Window.partitionBy()
    stats = slots.select(
        "_s",
        "txn_count",
        F.avg("txn_count").over(everything).alias("_mean"),
        F.stddev_pop("txn_count").over(everything).alias("_sd"),
    )
    out = stats.filter(
        (F.col("_sd") > 0) & (F.abs(F.col("txn_count") - F.col("_mean")) >= F.lit(z) * F.col("_sd"))
    )
    start = F.timestamp_micros((F.col("_s") * F.lit(width)).cast("bigint"))
    return out.select(
        start.alias("slot_start"),
        F.timestamp_micros((F.col("_s") * F.lit(width) + F.lit(width)).cast("bigint")).alias("slot_end"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        ((F.col("txn_count") - F.col("_mean")) / F.col("_sd")).cast("double").alias("z_score"),
    )


def top_cities(base: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchant cities with the highest VND value, ties by city name."""
    per = base.groupBy("merchant_city").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _fraud_count(),
        _sum0("amount_usd", "decimal(38,2)").alias("amount_usd"),
        _sum0("amount_vnd", "decimal(38,6)").alias("amount_vnd"),
    )
    ranked = _ranked(per, [F.col("amount_vnd").desc(), F.col("merchant_city").asc_nulls_last()], n)
    return ranked.select("rank", "merchant_city", "txn_count", "fraud_count", "amount_usd", "amount_vnd")


def fraud_by_geography(base: DataFrame) -> DataFrame:
    """Fraud rate per (state, city), per state and overall, from one rollup.

    A blank or missing state is 'UNKNOWN'; a null city stays its own group,
    told apart from a subtotal by ``grouping_id``.
    """
    df = base.select(state_or_unknown("merchant_state").alias("state"), F.col("merchant_city").alias("city"), "is_fraud_flag")
    agg = df.rollup("state", "city").agg(
        F.count(F.lit(1)).alias("txn_count"), _fraud_count(), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("all")
    return agg.select(
        level.alias("level"),
        "state",
        "city",
        F.col("txn_count").cast("bigint"),
        F.col("fraud_count").cast("bigint"),
        _rate("fraud_count", "txn_count").alias("fraud_rate"),
    )


def risky_groups(base: DataFrame, by: str, min_txns: int = 5, n: int = 10) -> DataFrame:
    """Groups with the highest fraud rate among those with at least ``min_txns`` rows."""
    per = (
        base.groupBy(by)
        .agg(F.count(F.lit(1)).alias("txn_count"), _fraud_count())
        .filter(F.col("txn_count") >= min_txns)
        .withColumn("fraud_rate", _rate("fraud_count", "txn_count"))
    )
    ranked = _ranked(per, [F.col("fraud_rate").desc(), F.col(by).asc_nulls_last()], n)
    return ranked.select("rank", by, "txn_count", "fraud_count", "fraud_rate")


def fraud_trend(base: DataFrame, grain: str = "day") -> DataFrame:
    """Counts and fraud rate per day (or month, year) and the change from the previous period with data."""
    period = F.to_date(F.date_trunc(grain, "event_ts"))
    per = (
        base.filter(F.col("event_ts").isNotNull())
        .groupBy(period.alias("day"))
        .agg(F.count(F.lit(1)).alias("txn_count"), _fraud_count())
        .withColumn("fraud_rate", _rate("fraud_count", "txn_count"))
    )
    # One row per period: a window over this small table orders the periods.
    prev = F.lag("fraud_rate").over(Window.partitionBy().orderBy("day"))
    return per.withColumn("rate_change", F.col("fraud_rate") - prev)


def fraud_loss(base: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """USD and VND totals of flagged rows and their share of all value."""
    fraud = F.col("is_fraud_flag") == 1
    aggs = [
        F.coalesce(F.sum(F.when(fraud, F.col("amount_usd"))), F.lit(0)).cast("decimal(38,2)").alias("fraud_usd"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount_vnd"))), F.lit(0)).cast("decimal(38,6)").alias("fraud_vnd"),
        _sum0("amount_usd", "decimal(38,2)").alias("total_usd"),
        _sum0("amount_vnd", "decimal(38,6)").alias("total_vnd"),
    ]
    df = base.groupBy(*by).agg(*aggs) if by else base.agg(*aggs)

    def share(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))

    return df.withColumn("usd_share", share("fraud_usd", "total_usd")).withColumn(
        "vnd_share", share("fraud_vnd", "total_vnd")
    )


def fraud_loss_by_month(base: DataFrame) -> DataFrame:
    """Monthly fraud loss (USD, VND), total USD and the fraud share of USD value."""
    df = fraud_loss(
        base.filter(F.col("event_ts").isNotNull()), by=[F.to_date(F.date_trunc("month", "event_ts")).alias("month")]
    )
    return df.select("month", "fraud_usd", "fraud_vnd", "total_usd", "usd_share")


def daily_summary(base: DataFrame) -> DataFrame:
    """Per event day: count, fraud count, USD and VND value, distinct users and cards."""
    return (
        base.filter(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            _fraud_count(),
            _sum0("amount_usd", "decimal(38,2)").alias("amount_usd"),
            _sum0("amount_vnd", "decimal(38,6)").alias("amount_vnd"),
            F.count_distinct("user_id").alias("users"),
            # A struct is never null, so a null card id counts as one value.
            F.count_distinct(F.struct("user_id", "card_id")).alias("cards"),
        )
    )


def online_vs_in_person(base: DataFrame) -> DataFrame:
    """Count, fraud rate and USD value of online ('ONLINE' city) and in-person sales."""
    channel = F.when(F.col("merchant_city") == "ONLINE", "online").otherwise("in_person")
    return (
        base.groupBy(channel.alias("channel"))
        .agg(F.count(F.lit(1)).alias("txn_count"), _fraud_count(), _sum0("amount_usd", "decimal(38,2)").alias("amount_usd"))
        .select("channel", "txn_count", "fraud_count", _rate("fraud_count", "txn_count").alias("fraud_rate"), "amount_usd")
    )


def refunds_by_merchant(base: DataFrame) -> DataFrame:
    """Refund count and value next to sales, for merchants with at least one refund."""
    neg = F.col("amount_usd") < 0
    pos = F.col("amount_usd") > 0
    return (
        base.groupBy("merchant_name")
        .agg(
            F.count(F.when(neg, F.lit(1))).alias("refund_count"),
            F.sum(F.when(neg, F.col("amount_usd"))).cast("decimal(38,2)").alias("refund_usd"),
            F.count(F.when(pos, F.lit(1))).alias("sale_count"),
            F.coalesce(F.sum(F.when(pos, F.col("amount_usd"))), F.lit(0)).cast("decimal(38,2)").alias("sale_usd"),
        )
        .filter(F.col("refund_count") > 0)
    )


def card_activity(base: DataFrame) -> DataFrame:
    """Per card: count, first and last use, signed USD value and fraud count."""
    return base.groupBy("user_id", "card_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        _sum0("amount_usd", "decimal(38,2)").alias("amount_usd"),
        _fraud_count(),
    )


def merchant_peak_hour(base: DataFrame) -> DataFrame:
    """Per merchant: the busiest UTC hour slot (earliest on ties), its count, and all rows."""
    slots = (
        base.filter(F.col("event_ts").isNotNull())
        .groupBy("merchant_name", F.date_trunc("hour", "event_ts").alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Largest count first, then the earliest slot: max of (n, -slot).
    best = F.max(F.struct(F.col("n"), (-F.unix_micros("slot")).alias("neg")))
    per = slots.groupBy("merchant_name").agg(best.alias("_b"), F.sum("n").alias("txn_count"))
    return per.select(
        "merchant_name",
        F.timestamp_micros(-F.col("_b.neg")).alias("peak_slot"),
        F.col("_b.n").cast("bigint").alias("peak_count"),
        F.col("txn_count").cast("bigint"),
    )


def first_fraud_per_card(base: DataFrame) -> DataFrame:
    """Per card with fraud: first fraud time, clean-or-not rows before it, and fraud count.

    Cards with fraud are found first (flagged rows only); the card's rows are
    then joined to that much smaller table and counted.
    """
    rows = base.filter(F.col("event_ts").isNotNull()).select("user_id", "card_id", "event_ts", "is_fraud_flag")
    firsts = (
        rows.filter(F.col("is_fraud_flag") == 1)
        .groupBy("user_id", "card_id")
        .agg(F.min("event_ts").alias("first_fraud_ts"), F.count(F.lit(1)).alias("fraud_count"))
    )
    r = rows.alias("r")
    f = firsts.select(
        F.col("user_id").alias("f_user"), F.col("card_id").alias("f_card"), "first_fraud_ts", "fraud_count"
    )
    key = F.col("r.user_id").eqNullSafe(F.col("f_user")) & F.col("r.card_id").eqNullSafe(F.col("f_card"))
    before = (
        r.join(f, key, "inner")
        .filter(F.col("r.event_ts") < F.col("first_fraud_ts"))
        .groupBy("f_user", "f_card")
        .agg(F.count(F.lit(1)).alias("txns_before"))
    )
    b = before.select(F.col("f_user").alias("b_user"), F.col("f_card").alias("b_card"), "txns_before")
    same = F.col("f_user").eqNullSafe(F.col("b_user")) & F.col("f_card").eqNullSafe(F.col("b_card"))
    return f.join(b, same, "left").select(
        F.col("f_user").alias("user_id"),
        F.col("f_card").alias("card_id"),
        "first_fraud_ts",
        F.coalesce("txns_before", F.lit(0)).cast("bigint").alias("txns_before"),
        F.col("fraud_count").cast("bigint"),
    )

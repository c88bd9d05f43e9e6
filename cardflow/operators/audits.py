"""Checks on the lake and the stream: partition counts, replays, conflicts, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.cleaning import is_blank
from cardflow.schemas import BUSINESS_KEY, DAY_PARTITIONS, WIRE_FIELDS


def partition_counts(lake: DataFrame) -> DataFrame:
    """Rows, fraud rows and distinct batches per day partition (text keys, nulls grouped)."""
    return lake.groupBy(*DAY_PARTITIONS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("is_fraud_flag") == 1, F.lit(1))).alias("fraud_count"),
        F.count_distinct("batch_id").alias("batches"),
    )


def replayed_rows(lake: DataFrame) -> DataFrame:
    """Rows written two or more times identically, with the number of copies.

    Candidates are first found on (seq, batch_id) alone, a narrow shuffle;
    only those candidates are then grouped on every column.
    """
    cand = lake.groupBy("seq", "batch_id").count().filter(F.col("count") >= 2).select("seq", "batch_id")
    key = lake["seq"].eqNullSafe(cand["seq"]) & lake["batch_id"].eqNullSafe(cand["batch_id"])
    rows = lake.join(cand, key, "left_semi")
    return (
        rows.groupBy(*lake.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("seq", "batch_id", "copies")
    )


def key_conflicts(lake: DataFrame) -> DataFrame:
    """Business keys the lake holds in more than one micro-batch."""
    return (
        lake.filter(F.col("user_id").isNotNull())
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.count(F.lit(1)).alias("rows"),
            F.min("seq").alias("first_seq"),
        )
        .filter(F.col("batches") >= 2)
    )


def reconcile(stream_seqs: DataFrame, lake: DataFrame) -> DataFrame:
    """How many message positions are in both the stream and the lake, or only one.

    Both sides are reduced to (seq, side) and grouped by seq, which dedupes
    repeated lake rows on the map side; no join is needed.
    """
    s = stream_seqs.select("seq", F.lit(1).alias("_s"), F.lit(0).alias("_l"))
    l = lake.filter(F.col("seq").isNotNull()).select("seq", F.lit(0).alias("_s"), F.lit(1).alias("_l"))
    per = s.unionByName(l).groupBy("seq").agg(F.max("_s").alias("s"), F.max("_l").alias("l"))
    totals = per.agg(
        F.count(F.when((F.col("s") == 1) & (F.col("l") == 1), F.lit(1))).alias("in_both"),
        F.count(F.when((F.col("s") == 1) & (F.col("l") == 0), F.lit(1))).alias("stream_only"),
        F.count(F.when((F.col("s") == 0) & (F.col("l") == 1), F.lit(1))).alias("lake_only"),
    )
    return totals.select(
        F.expr("stack(3, 'in_both', in_both, 'stream_only', stream_only, 'lake_only', lake_only) as (status, seqs)")
    )


def late_arrivals(curated: DataFrame) -> DataFrame:
    """Per arrival day: rows and how many arrived more than an hour, a day, a year late."""
    lag = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    hour = 3600 * 1_000_000
    return (
        curated.filter(F.col("event_ts").isNotNull())
        .withColumn("_lag", lag)
        .groupBy(F.to_date("ingest_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") > hour, F.lit(1))).alias("late_hour"),
            F.count(F.when(F.col("_lag") > 24 * hour, F.lit(1))).alias("late_day"),
            F.count(F.when(F.col("_lag") > 365 * 24 * hour, F.lit(1))).alias("late_year"),
            (F.max("_lag") / F.lit(float(hour))).alias("max_lag_hours"),
        )
    )


def repeated_keys(curated_with_value: DataFrame) -> DataFrame:
    """Business keys that arrived more than once: copies, first and last seq, distinct payloads."""
    return (
        curated_with_value.groupBy(*BUSINESS_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_distinct("value").alias("variants"),
        )
        .filter(F.col("copies") >= 2)
    )


def field_fill_counts(decoded_curated: DataFrame) -> DataFrame:
    """Per wire field: rows missing it, leaving it blank, or filling it; plus parse failures.

    One aggregate pass computes every count; ``stack`` turns it into rows.
    """
    aggs = []
    for wire, name in WIRE_FIELDS:
        c = F.col(name)
        aggs += [
            F.count(F.when(c.isNull(), F.lit(1))).alias(f"{name}__m"),
            F.count(F.when(c.isNotNull() & is_blank(c), F.lit(1))).alias(f"{name}__b"),
            F.count(F.when(c.isNotNull() & ~is_blank(c), F.lit(1))).alias(f"{name}__f"),
        ]
    filled_amount = F.col("amount").isNotNull() & ~is_blank("amount")
    aggs.append(F.count(F.when(filled_amount & F.col("amount_usd").isNull(), F.lit(1))).alias("amount_unparsed__f"))
    parts = [F.col(c).isNotNull() & ~is_blank(c) for c in ("year", "month", "day", "time")]
    all_parts = parts[0] & parts[1] & parts[2] & parts[3]
    aggs.append(F.count(F.when(all_parts & F.col("event_ts").isNull(), F.lit(1))).alias("event_time_invalid__f"))
    one = decoded_curated.agg(*aggs)
    entries = [
        f"'{wire}', `{name}__m`, `{name}__b`, `{name}__f`" for wire, name in WIRE_FIELDS
    ] + ["'amount_unparsed', 0L, 0L, amount_unparsed__f", "'event_time_invalid', 0L, 0L, event_time_invalid__f"]
    expr = f"stack({len(entries)}, {', '.join(entries)}) as (field, missing, blank, filled)"
    return one.select(F.expr(expr))

"""Reports over the curated lake.

Every report starts from the lake's base rows: rows with a user, one per
business key (user, card, date text, time text, amount, merchant; nulls
equal), the lowest seq kept. The ``*_SQL`` constants state the same results
in plain SQL over the ``lake_txns`` table, as a cross-check.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import audits, reports, runs, sketches
from cardflow.functions.cleaning import state_or_unknown
from cardflow.session import shared_dir
from cardflow.sources.report_table import ReportTable
from cardflow.sources.tables import read_table, table_path

BASE_ROWS_SQL = """
base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, card_id, txn_date, txn_time, amount_usd, merchant_name
      ORDER BY seq NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST,
               merchant_city NULLS FIRST, merchant_state NULLS FIRST, zip NULLS FIRST,
               is_fraud_label NULLS FIRST, is_fraud_flag NULLS FIRST, exchange_rate NULLS FIRST,
               amount_vnd NULLS FIRST, event_ts NULLS FIRST, batch_id NULLS FIRST, p_year NULLS FIRST,
               p_month NULLS FIRST, p_day NULLS FIRST) AS rn
    FROM lake_txns WHERE user_id IS NOT NULL) t
  WHERE rn = 1)
"""


def base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base rows of the lake, from a table that all reports share.

    The first report since the lake's files changed makes the table in the
    shared folder. Later ones, in any process, read only their own columns.
    """
    lake, path = read_table(spark, data_dir, "lake_txns"), table_path(data_dir, "lake_txns")
    # One row per file; the contents aren't read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    table = ReportTable(f"{shared_dir(spark)}/cardflow/report_tables/{state[0]}_{state[1] or 0:x}")
    if table.table.version(spark) is None:
        # Numbered by time, so that two processes that make it at once don't disturb each other.
        table.update(lake, time.time_ns())
    return table.read(spark)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, signed USD value and share of all transactions per hour of day."""
    return reports.volume_by_hour(base_rows(spark, data_dir))


VOLUME_BY_HOUR_SQL = f"""
WITH {BASE_ROWS_SQL},
h AS (SELECT hour(event_ts) AS hour, count(*) AS n, sum(amount_usd) AS usd FROM base
      WHERE event_ts IS NOT NULL GROUP BY 1),
hours AS (SELECT range::INT AS hour FROM range(24))
SELECT hours.hour, coalesce(n, 0)::BIGINT AS txn_count, coalesce(usd, 0)::DECIMAL(38,2) AS amount_usd,
       coalesce(n::DOUBLE / (SELECT sum(n) FROM h), 0)::DOUBLE AS share
FROM hours LEFT JOIN h USING (hour) ORDER BY hour
"""


def abnormal_volume_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly slots whose count lies two or more standard deviations from the mean slot."""
    return reports.abnormal_volume(base_rows(spark, data_dir), slot_minutes=60, z=2.0)


ABNORMAL_VOLUME_SLOTS_SQL = f"""
WITH {BASE_ROWS_SQL},
s AS (SELECT date_trunc('hour', event_ts) AS slot_start, count(*) AS txn_count FROM base
      WHERE event_ts IS NOT NULL GROUP BY 1),
st AS (SELECT avg(txn_count) AS m, stddev_pop(txn_count) AS sd FROM s)
SELECT slot_start, slot_start + INTERVAL 1 HOUR AS slot_end, txn_count::BIGINT AS txn_count,
       ((txn_count - m) / sd)::DOUBLE AS z_score
FROM s, st WHERE sd > 0 AND abs(txn_count - m) >= 2 * sd ORDER BY slot_start
"""


def top_cities_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchant cities with the highest VND value, with transaction and fraud counts."""
    return reports.top_cities(base_rows(spark, data_dir), n=10)


TOP_CITIES_BY_VALUE_SQL = f"""
WITH {BASE_ROWS_SQL},
c AS (SELECT merchant_city, count(*)::BIGINT AS txn_count,
             count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count,
             coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS amount_usd,
             coalesce(sum(amount_vnd), 0)::DECIMAL(38,6) AS amount_vnd
      FROM base GROUP BY merchant_city)
SELECT (row_number() OVER (ORDER BY amount_vnd DESC, merchant_city ASC NULLS LAST))::INT AS rank, *
FROM c ORDER BY amount_vnd DESC, merchant_city ASC NULLS LAST LIMIT 10
"""


def fraud_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per state and city, per state, and overall."""
    return reports.fraud_by_geography(base_rows(spark, data_dir))


FRAUD_BY_GEOGRAPHY_SQL = f"""
WITH {BASE_ROWS_SQL},
g AS (SELECT CASE WHEN merchant_state IS NULL OR trim(merchant_state, ' \t\n\r') = '' THEN 'UNKNOWN'
                  ELSE merchant_state END AS state, merchant_city AS city, is_fraud_flag FROM base)
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, count(*)::BIGINT AS txn_count,
       count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count,
       (count(*) FILTER (WHERE is_fraud_flag = 1))::DOUBLE / count(*) AS fraud_rate
FROM g GROUP BY ROLLUP (state, city)
"""


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and rate per hour of day."""
    return reports.fraud_by_hour(base_rows(spark, data_dir))


FRAUD_BY_HOUR_SQL = f"""
WITH {BASE_ROWS_SQL},
h AS (SELECT hour(event_ts) AS hour, count(*) AS n, count(*) FILTER (WHERE is_fraud_flag = 1) AS f
      FROM base WHERE event_ts IS NOT NULL GROUP BY 1),
hours AS (SELECT range::INT AS hour FROM range(24))
SELECT hours.hour, coalesce(n, 0)::BIGINT AS txn_count, coalesce(f, 0)::BIGINT AS fraud_count,
       (f::DOUBLE / n)::DOUBLE AS fraud_rate
FROM hours LEFT JOIN h USING (hour) ORDER BY hour
"""


def risky_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the highest fraud rate among those with five or more transactions."""
    return reports.risky_groups(base_rows(spark, data_dir), "merchant_name", min_txns=5, n=10)


def _risky_sql(by: str) -> str:
    return f"""
WITH {BASE_ROWS_SQL},
g AS (SELECT {by}, count(*)::BIGINT AS txn_count, count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count
      FROM base GROUP BY {by} HAVING count(*) >= 5),
r AS (SELECT *, fraud_count::DOUBLE / txn_count AS fraud_rate FROM g)
SELECT (row_number() OVER (ORDER BY fraud_rate DESC, {by} ASC NULLS LAST))::INT AS rank,
       {by}, txn_count, fraud_count, fraud_rate
FROM r ORDER BY fraud_rate DESC, {by} ASC NULLS LAST LIMIT 10
"""


RISKY_MERCHANTS_SQL = _risky_sql("merchant_name")


def risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the highest fraud rate among those with five or more transactions."""
    return reports.risky_groups(base_rows(spark, data_dir), "user_id", min_txns=5, n=10)


RISKY_USERS_SQL = _risky_sql("user_id")


def rapid_transaction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, runs of three or more transactions each within 60 minutes of the previous."""
    base = base_rows(spark, data_dir).select("user_id", "event_ts", "amount_usd", "is_fraud_flag")
    out = runs.rapid_runs(base, by=("user_id",), gap_minutes=60, min_len=3)
    return out.select(
        "user_id",
        "run_start",
        "run_end",
        F.col("txn_count").cast("bigint"),
        F.col("amount_usd").cast("decimal(38,2)"),
        F.col("is_fraud_flag").cast("bigint").alias("fraud_count"),
    )


RAPID_TRANSACTION_RUNS_SQL = f"""
WITH {BASE_ROWS_SQL},
o AS (SELECT user_id, event_ts, amount_usd, is_fraud_flag,
             lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev
      FROM base WHERE event_ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS run_id FROM o)
SELECT user_id, min(event_ts) AS run_start, max(event_ts) AS run_end, count(*)::BIGINT AS txn_count,
       coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS amount_usd,
       sum(is_fraud_flag)::BIGINT AS fraud_count
FROM s GROUP BY user_id, run_id HAVING count(*) >= 3
"""


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts, fraud rate and its change from the previous day with data."""
    return reports.fraud_trend(base_rows(spark, data_dir), "day")


FRAUD_TREND_SQL = f"""
WITH {BASE_ROWS_SQL},
d AS (SELECT event_ts::DATE AS day, count(*)::BIGINT AS txn_count,
             count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count
      FROM base WHERE event_ts IS NOT NULL GROUP BY 1),
r AS (SELECT *, fraud_count::DOUBLE / txn_count AS fraud_rate FROM d)
SELECT *, fraud_rate - lag(fraud_rate) OVER (ORDER BY day) AS rate_change FROM r ORDER BY day
"""


def fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD and VND totals of flagged transactions and their share of all value."""
    return reports.fraud_loss(base_rows(spark, data_dir))


FRAUD_LOSS_SQL = f"""
WITH {BASE_ROWS_SQL},
t AS (SELECT coalesce(sum(amount_usd) FILTER (WHERE is_fraud_flag = 1), 0)::DECIMAL(38,2) AS fraud_usd,
             coalesce(sum(amount_vnd) FILTER (WHERE is_fraud_flag = 1), 0)::DECIMAL(38,6) AS fraud_vnd,
             coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS total_usd,
             coalesce(sum(amount_vnd), 0)::DECIMAL(38,6) AS total_vnd FROM base)
SELECT *, CASE WHEN total_usd <> 0 THEN (fraud_usd / total_usd)::DOUBLE END AS usd_share,
          CASE WHEN total_vnd <> 0 THEN (fraud_vnd / total_vnd)::DOUBLE END AS vnd_share FROM t
"""


def fraud_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud loss in USD and VND and its share of all USD value."""
    return reports.fraud_loss_by_month(base_rows(spark, data_dir))


FRAUD_LOSS_BY_MONTH_SQL = f"""
WITH {BASE_ROWS_SQL},
t AS (SELECT date_trunc('month', event_ts)::DATE AS month,
             coalesce(sum(amount_usd) FILTER (WHERE is_fraud_flag = 1), 0)::DECIMAL(38,2) AS fraud_usd,
             coalesce(sum(amount_vnd) FILTER (WHERE is_fraud_flag = 1), 0)::DECIMAL(38,6) AS fraud_vnd,
             coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS total_usd
      FROM base WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN total_usd <> 0 THEN (fraud_usd / total_usd)::DOUBLE END AS usd_share FROM t ORDER BY month
"""


def daily_lake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction day: counts, value, distinct users and cards."""
    return reports.daily_summary(base_rows(spark, data_dir))


DAILY_LAKE_SUMMARY_SQL = f"""
WITH {BASE_ROWS_SQL}
SELECT event_ts::DATE AS day, count(*)::BIGINT AS txn_count,
       count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count,
       coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS amount_usd,
       coalesce(sum(amount_vnd), 0)::DECIMAL(38,6) AS amount_vnd,
       count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT (user_id, card_id))::BIGINT AS cards
FROM base WHERE event_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def online_vs_in_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online versus in-person transactions: count, value and fraud rate."""
    return reports.online_vs_in_person(base_rows(spark, data_dir))


ONLINE_VS_IN_PERSON_SQL = f"""
WITH {BASE_ROWS_SQL}
SELECT CASE WHEN merchant_city = 'ONLINE' THEN 'online' ELSE 'in_person' END AS channel,
       count(*)::BIGINT AS txn_count, count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count,
       (count(*) FILTER (WHERE is_fraud_flag = 1))::DOUBLE / count(*) AS fraud_rate,
       coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS amount_usd
FROM base GROUP BY 1
"""


def refunds_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count and value per merchant, next to its sales."""
    return reports.refunds_by_merchant(base_rows(spark, data_dir))


REFUNDS_BY_MERCHANT_SQL = f"""
WITH {BASE_ROWS_SQL}
SELECT merchant_name, count(*) FILTER (WHERE amount_usd < 0)::BIGINT AS refund_count,
       sum(amount_usd) FILTER (WHERE amount_usd < 0)::DECIMAL(38,2) AS refund_usd,
       count(*) FILTER (WHERE amount_usd > 0)::BIGINT AS sale_count,
       coalesce(sum(amount_usd) FILTER (WHERE amount_usd > 0), 0)::DECIMAL(38,2) AS sale_usd
FROM base GROUP BY merchant_name HAVING count(*) FILTER (WHERE amount_usd < 0) > 0
"""


def card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: count, first and last use, value and fraud count."""
    return reports.card_activity(base_rows(spark, data_dir))


CARD_ACTIVITY_SQL = f"""
WITH {BASE_ROWS_SQL}
SELECT user_id, card_id, count(*)::BIGINT AS txn_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS amount_usd,
       count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count
FROM base GROUP BY user_id, card_id
"""


def card_fraud_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with three or more fraudulent transactions inside some 24-hour span."""
    base = base_rows(spark, data_dir).select("user_id", "card_id", "event_ts", "is_fraud_flag")
    return runs.fraud_bursts(base, by=("user_id", "card_id"), window_hours=24, min_count=3)


CARD_FRAUD_BURSTS_SQL = f"""
WITH {BASE_ROWS_SQL},
f AS (SELECT user_id, card_id, event_ts FROM base WHERE is_fraud_flag = 1 AND event_ts IS NOT NULL),
c AS (SELECT user_id, card_id, event_ts,
             count(*) OVER (PARTITION BY user_id, card_id ORDER BY event_ts
                            RANGE BETWEEN CURRENT ROW AND INTERVAL '86399999999 microseconds' FOLLOWING) AS n
      FROM f)
SELECT user_id, card_id, count(*)::BIGINT AS fraud_count, max(n)::BIGINT AS max_in_24h,
       min(event_ts) FILTER (WHERE n >= 3) AS burst_start
FROM c GROUP BY user_id, card_id HAVING max(n) >= 3
"""


def merchant_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the busiest one-hour slot and its count."""
    return reports.merchant_peak_hour(base_rows(spark, data_dir))


MERCHANT_PEAK_HOUR_SQL = f"""
WITH {BASE_ROWS_SQL},
s AS (SELECT merchant_name, date_trunc('hour', event_ts) AS slot, count(*) AS n FROM base
      WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT merchant_name, arg_min(slot, (-n, slot)) AS peak_slot, max(n)::BIGINT AS peak_count,
       sum(n)::BIGINT AS txn_count
FROM s GROUP BY merchant_name
"""


def first_fraud_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each card first saw fraud and how many transactions it made before."""
    return reports.first_fraud_per_card(base_rows(spark, data_dir))


FIRST_FRAUD_PER_CARD_SQL = f"""
WITH {BASE_ROWS_SQL},
b AS (SELECT * FROM base WHERE event_ts IS NOT NULL),
f AS (SELECT user_id, card_id, min(event_ts) AS first_fraud_ts, count(*)::BIGINT AS fraud_count
      FROM b WHERE is_fraud_flag = 1 GROUP BY 1, 2)
SELECT f.user_id, f.card_id, f.first_fraud_ts,
       (SELECT count(*) FROM b WHERE b.user_id = f.user_id AND b.card_id IS NOT DISTINCT FROM f.card_id
          AND b.event_ts < f.first_fraud_ts)::BIGINT AS txns_before,
       f.fraud_count
FROM f
"""


def approx_distinct_cards_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per merchant (HyperLogLog, about 1% error) and exact counts."""
    base = base_rows(spark, data_dir)
    out = sketches.approx_distinct(base, ["merchant_name"], ["user_id", "card_id"], name="cards_est")
    return out.select("merchant_name", F.col("cards_est").cast("bigint"), F.col("txn_count").cast("bigint"))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per transaction day and exact counts."""
    base = base_rows(spark, data_dir).filter(F.col("event_ts").isNotNull())
    out = sketches.approx_distinct(base, [F.to_date("event_ts").alias("day")], ["user_id"], name="users_est")
    return out.select("day", F.col("users_est").cast("bigint"), F.col("txn_count").cast("bigint"))


def approx_amount_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signed amounts per merchant state."""
    base = base_rows(spark, data_dir).withColumn("state", state_or_unknown("merchant_state"))
    out = sketches.approx_quantiles(base, ["state"], "amount_usd", (0.5, 0.9, 0.99), 10_000)
    return out.select(
        "state",
        F.col("n").cast("bigint"),
        F.col("p50").cast("decimal(18,2)"),
        F.col("p90").cast("decimal(18,2)"),
        F.col("p99").cast("decimal(18,2)"),
    )


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants carrying at least 1% of transactions, from a frequent-items sketch."""
    base = base_rows(spark, data_dir).select("merchant_name")
    out = sketches.heavy_hitters(base, "merchant_name", support=0.01, error=0.0005)
    return out.select("merchant_name", F.col("count_est").cast("bigint"))


def lake_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows and batches per day partition of the lake."""
    return audits.partition_counts(read_table(spark, data_dir, "lake_txns"))


LAKE_PARTITION_COUNTS_SQL = """
SELECT p_year, p_month, p_day, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count,
       count(DISTINCT batch_id)::BIGINT AS batches
FROM lake_txns GROUP BY 1, 2, 3
"""


def lake_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows a retried micro-batch appended more than once."""
    return audits.replayed_rows(read_table(spark, data_dir, "lake_txns"))


LAKE_REPLAYED_ROWS_SQL = """
SELECT seq, batch_id, count(*)::BIGINT AS copies FROM lake_txns
GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING count(*) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "user_id, card_id, txn_date, txn_time, year, month, day, merchant_name, merchant_city, merchant_state, "
    "zip, amount_usd, is_fraud_label, is_fraud_flag, exchange_rate, amount_vnd, event_ts, seq, batch_id, "
    "p_year, p_month, p_day",
)


def lake_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys held in more than one micro-batch of the lake."""
    return audits.key_conflicts(read_table(spark, data_dir, "lake_txns"))


LAKE_KEY_CONFLICTS_SQL = """
SELECT user_id, card_id, txn_date, txn_time, amount_usd, merchant_name,
       count(DISTINCT batch_id)::BIGINT AS batches, count(*)::BIGINT AS rows, min(seq) AS first_seq
FROM lake_txns WHERE user_id IS NOT NULL
GROUP BY user_id, card_id, txn_date, txn_time, amount_usd, merchant_name
HAVING count(DISTINCT batch_id) >= 2
"""


def fraud_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transaction and fraud counts, fraud rate and its change from the previous month with data."""
    out = reports.fraud_trend(base_rows(spark, data_dir), "month")
    return out.select(F.col("day").alias("month"), "txn_count", "fraud_count", "fraud_rate", "rate_change")


FRAUD_TREND_BY_MONTH_SQL = f"""
WITH {BASE_ROWS_SQL},
d AS (SELECT date_trunc('month', event_ts)::DATE AS month, count(*)::BIGINT AS txn_count,
             count(*) FILTER (WHERE is_fraud_flag = 1)::BIGINT AS fraud_count
      FROM base WHERE event_ts IS NOT NULL GROUP BY 1),
r AS (SELECT *, fraud_count::DOUBLE / txn_count AS fraud_rate FROM d)
SELECT *, fraud_rate - lag(fraud_rate) OVER (ORDER BY month) AS rate_change FROM r ORDER BY month
"""


def fraud_loss_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud loss in USD and VND per merchant state ('UNKNOWN' when blank) and its share of the state's value."""
    base = base_rows(spark, data_dir)
    out = reports.fraud_loss(base, by=[state_or_unknown("merchant_state").alias("state")])
    return out.select("state", "fraud_usd", "fraud_vnd", "total_usd", "total_vnd", "usd_share", "vnd_share")


FRAUD_LOSS_BY_STATE_SQL = f"""
WITH {BASE_ROWS_SQL},
t AS (SELECT CASE WHEN merchant_state IS NULL OR regexp_matches(merchant_state, '^\\s*$') THEN 'UNKNOWN'
                  ELSE merchant_state END AS state,
             coalesce(sum(amount_usd) FILTER (WHERE is_fraud_flag = 1), 0)::DECIMAL(38,2) AS fraud_usd,
             coalesce(sum(amount_vnd) FILTER (WHERE is_fraud_flag = 1), 0)::DECIMAL(38,6) AS fraud_vnd,
             coalesce(sum(amount_usd), 0)::DECIMAL(38,2) AS total_usd,
             coalesce(sum(amount_vnd), 0)::DECIMAL(38,6) AS total_vnd
      FROM base GROUP BY 1)
SELECT *, CASE WHEN total_usd <> 0 THEN (fraud_usd / total_usd)::DOUBLE END AS usd_share,
          CASE WHEN total_vnd <> 0 THEN (fraud_vnd / total_vnd)::DOUBLE END AS vnd_share FROM t
"""

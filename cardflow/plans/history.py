"""Jobs over the historical transaction file: features, segments, backfill, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.cleaning import event_time
from cardflow.operators import history, messages, rates, segments
from cardflow.operators.curate import curate, keep_first
from cardflow.plans.transactions import CURATED_SQL, DECODED_SQL, VALID_QUOTES_SQL
from cardflow.schemas import BUSINESS_KEY, DAY_PARTITIONS, LAKE_ROW_COLUMNS
from cardflow.session import run_dir
from cardflow.sources.encode import encode_transactions, publish_messages
from cardflow.sources.sinks import with_day_partitions, write_day_partitioned
from cardflow.sources.streams import read_transaction_stream
from cardflow.sources.tables import read_card_history, read_table, table_path


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.transaction_features(read_card_history(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural features of each historical transaction."""
    return _features(spark, data_dir)


TRANSACTION_FEATURES_SQL = """
SELECT *,
  CASE WHEN regexp_matches(trim(replace(amount, '$', ''), ' \t\n\r'), '^[+-]?[0-9]+(\\.[0-9]+)?$')
       THEN abs(trim(replace(amount, '$', ''), ' \t\n\r')::DECIMAL(38,18))::DOUBLE END AS amount_usd,
  CASE WHEN regexp_matches(substr(time, 1, 2), '^[0-9]{2}$') AND substr(time, 1, 2)::INT <= 23
       THEN substr(time, 1, 2)::INT END AS hour,
  CASE WHEN regexp_matches(errors, '\\S') THEN 1 ELSE 0 END AS is_error,
  CASE WHEN is_fraud_label = 'Yes' THEN 1 ELSE 0 END AS is_fraud,
  CASE WHEN use_chip = 'Yes' THEN 1 ELSE 0 END AS chip
FROM card_history
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of amount, hour, chip and error (population deviation) per fittable row."""
    rows = segments.fittable(_features(spark, data_dir))
    z = segments.standardize(rows, segments.feature_stats(rows))
    return z.select("user_id", "card_id", "amount_z", "hour_z", "chip_z", "error_z")


STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({TRANSACTION_FEATURES_SQL}),
r AS (SELECT * FROM f WHERE amount_usd IS NOT NULL AND hour IS NOT NULL),
s AS (SELECT avg(amount_usd) ma, stddev_pop(amount_usd) sa, avg(hour) mh, stddev_pop(hour) sh,
             avg(chip) mc, stddev_pop(chip) sc, avg(is_error) me, stddev_pop(is_error) se FROM r)
SELECT user_id, card_id,
  CASE WHEN sa > 0 THEN (amount_usd - ma) / sa ELSE 0 END::DOUBLE AS amount_z,
  CASE WHEN sh > 0 THEN (hour - mh) / sh ELSE 0 END::DOUBLE AS hour_z,
  CASE WHEN sc > 0 THEN (chip - mc) / sc ELSE 0 END::DOUBLE AS chip_z,
  CASE WHEN se > 0 THEN (is_error - me) / se ELSE 0 END::DOUBLE AS error_z
FROM r, s
"""


def _fraud_rates_sql(by: str, name: str) -> str:
    return f"""
WITH f AS ({TRANSACTION_FEATURES_SQL})
SELECT {by} AS {name}, count(*)::BIGINT AS txn_count, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM f GROUP BY 1
"""


def fraud_by_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per merchant category code."""
    return history.fraud_by_mcc(_features(spark, data_dir))


FRAUD_BY_MERCHANT_CATEGORY_SQL = _fraud_rates_sql("mcc", "mcc")


def fraud_by_chip_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate for chip and non-chip transactions."""
    return history.fraud_by_chip(_features(spark, data_dir))


FRAUD_BY_CHIP_USE_SQL = _fraud_rates_sql("chip", "chip")


def fraud_by_error_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per reported transaction error."""
    return history.fraud_by_error(_features(spark, data_dir))


FRAUD_BY_ERROR_TYPE_SQL = f"""
WITH f AS ({TRANSACTION_FEATURES_SQL}),
e AS (SELECT DISTINCT rowid_, error, is_fraud FROM (
        SELECT row_number() OVER () AS rowid_, is_fraud,
               unnest(list_transform(string_split(errors, ','), lambda x: trim(x, ' \t\n\r'))) AS error
        FROM f WHERE errors IS NOT NULL) WHERE error <> '')
SELECT error, count(*)::BIGINT AS txn_count, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM e GROUP BY error
"""


def replay_history_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical file encoded as transaction messages, published to a landing folder."""
    encoded = encode_transactions(read_card_history(spark, data_dir))
    path = f"{run_dir(spark, 'replay_history')}/txn_messages"
    publish_messages(encoded, path)
    return spark.read.schema(encoded.schema).parquet(path)


def backfill_lake_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical file into a day-partitioned lake, converted as of each event time.

    One row per business key; where copies differ, the one least in its other
    columns (as text, nulls first) is kept. Days are written with dynamic
    overwrite, so a rerun replaces the days it wrote.
    """
    cleaned = curate(read_card_history(spark, data_dir))
    rest = ["year", "month", "day", "merchant_city", "merchant_state", "zip", "is_fraud_label"]
    unique = keep_first(cleaned, BUSINESS_KEY, rest)
    quotes = rates.valid_quotes(read_table(spark, data_dir, "rate_messages"))
    converted = rates.convert_as_of(unique, quotes, on="event_ts").select(*LAKE_ROW_COLUMNS)
    path = f"{run_dir(spark, 'backfill')}/lake"
    write_day_partitioned(with_day_partitions(converted), path)
    schema = T.StructType(converted.schema.fields + [T.StructField(p, T.StringType()) for p in DAY_PARTITIONS])
    return spark.read.schema(schema).parquet(path).select(*LAKE_ROW_COLUMNS)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    model = segments.fit_segments(features, k=4, seed=42)
    return model.assign(features)


def segment_pseudo_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four behavioural segments of historical transactions, exported as CSV with features."""
    labelled = _labelled(spark, data_dir)
    segments.export_segments(labelled, f"{run_dir(spark, 'segments')}/pseudo_users_csv")
    return labelled


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of k-means for k = 2..8 on the standardised features."""
    points = segments.elbow_curve(_features(spark, data_dir), range(2, 9), seed=42)
    return spark.createDataFrame(points, "k int, inertia double")


def risky_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per behavioural segment, riskiest first."""
    return segments.risky_segments(_labelled(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean raw features of each behavioural segment."""
    return segments.segment_profiles(_labelled(spark, data_dir))


def segment_incoming_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label arriving stream transactions with the segment model fitted on the historical file.

    The model is fitted once (batch); the transaction changelog is then read
    as a stream, decoded, given the same features, labelled by the model in
    each micro-batch and appended to a labelled table with the file sink.
    """
    model = segments.fit_segments(_features(spark, data_dir), k=4, seed=42)
    root = run_dir(spark, "segment_incoming")
    stream = read_transaction_stream(spark, table_path(data_dir, "txn_messages"))
    decoded = messages.decode_transactions(stream, keep=("seq",))
    labelled = model.assign(segments.transaction_features(decoded)).select(
        "seq", "user_id", "card_id", "amount_usd", "hour", "chip", "is_error", "is_fraud", "pseudo_user"
    )
    (
        labelled.writeStream.format("parquet")
        .option("path", f"{root}/labelled")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(labelled.schema).parquet(f"{root}/labelled")


# The backfill stated in plain SQL over ``card_history`` and ``rate_messages``:
# the stream's cleaning rules applied to the file's rows.
_HISTORY_DECODED_SQL = """
decoded AS (SELECT NULL::BIGINT AS seq, NULL::TIMESTAMP AS ingest_ts, NULL::BLOB AS value, * FROM card_history)
"""

BACKFILL_LAKE_FROM_HISTORY_SQL = (
    "WITH "
    + CURATED_SQL.replace(DECODED_SQL, _HISTORY_DECODED_SQL)
    + f""",
{VALID_QUOTES_SQL},
usd AS (SELECT * FROM quotes WHERE currency = 'USD'),
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, card_id, txn_date, txn_time, amount_usd, merchant_name
    ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, merchant_city NULLS FIRST,
             merchant_state NULLS FIRST, zip NULLS FIRST, is_fraud_label NULLS FIRST) AS rn
  FROM curated) WHERE rn = 1),
rated AS (SELECT k.*, coalesce((SELECT u.rate FROM usd u WHERE u.ingest_ts <= k.event_ts
                                ORDER BY u.ingest_ts DESC, u.seq DESC LIMIT 1), 25000)::DECIMAL(18,4) AS exchange_rate
          FROM kept k)
SELECT user_id, card_id, txn_date, txn_time, year, month, day, merchant_name, merchant_city, merchant_state, zip,
       amount_usd, is_fraud_label, is_fraud_flag, exchange_rate, (amount_usd * exchange_rate)::DECIMAL(37,6) AS amount_vnd,
       event_ts
FROM rated
"""
)


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, each segment's share of incoming transactions against its share in the history.

    The model is fitted on the historical file; both the history and the
    stream's decoded transactions are labelled by it. A share that moves far
    from its historical value signals that the segments need refitting.
    """
    history = _features(spark, data_dir)
    model = segments.fit_segments(history, k=4, seed=42)
    past = model.assign(history).filter(F.col("pseudo_user").isNotNull())
    base = past.groupBy("pseudo_user").agg(F.count(F.lit(1)).alias("_n"))
    base = base.withColumn("history_share", F.col("_n") / F.sum("_n").over(Window.partitionBy())).drop("_n")
    decoded = messages.decode_transactions(read_table(spark, data_dir, "txn_messages"), keep=("seq",))
    labelled = model.assign(segments.transaction_features(decoded)).filter(F.col("pseudo_user").isNotNull())
    timed = labelled.withColumn("day", F.to_date(event_time("year", "month", "day", "time"))).filter(
        F.col("day").isNotNull()
    )
    per_day = timed.groupBy("day", "pseudo_user").agg(F.count(F.lit(1)).alias("txn_count"))
    share = F.col("txn_count") / F.sum("txn_count").over(Window.partitionBy("day"))
    out = per_day.withColumn("share", share).join(F.broadcast(base), "pseudo_user", "left")
    return out.select(
        "day", "pseudo_user", "txn_count", "share", "history_share",
        (F.col("share") - F.col("history_share")).alias("share_change"),
    )

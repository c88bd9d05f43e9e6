"""Writers for the day-partitioned lake and exported tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schemas import DAY_PARTITIONS, LAKE_TXNS, OWN_BATCH
from cardflow.sources.tables import read_if_present

# CSV with a header that keeps every value as it is: blanks at either end, and
# quotes doubled as the CSV reader expects them.
CSV_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Column names of the curated lake in the CSV layout downstream tools expect,
# in file order, keyed by the engine's names.
CSV_LAYOUT = [
    ("user_id", "User"),
    ("card_id", "Card"),
    ("txn_date", "Transaction_Date"),
    ("txn_time", "Transaction_Time"),
    ("year", "Year"),
    ("month", "Month"),
    ("day", "Day"),
    ("merchant_name", "Merchant Name"),
    ("merchant_city", "Merchant City"),
    ("merchant_state", "Merchant State"),
    ("zip", "Zip"),
    ("amount_usd", "Amount_USD"),
    ("is_fraud_label", "Is Fraud?"),
    ("is_fraud_flag", "Is_Fraud_Flag"),
    ("exchange_rate", "Exchange_Rate"),
    ("amount_vnd", "Amount_VND"),
]


def with_day_partitions(df: DataFrame) -> DataFrame:
    """Copy year, month and day text into the partition columns.

    The originals stay in the data files, so the day text survives even where
    a partition value would be escaped in a folder name.
    """
    return df.withColumns({"p_year": F.col("year"), "p_month": F.col("month"), "p_day": F.col("day")})


def partition_keys(df: DataFrame) -> DataFrame:
    """Alias of ``with_day_partitions``: add p_year, p_month, p_day."""
    return with_day_partitions(df)


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write curated rows into day partitions as Parquet, or as CSV in the downstream layout.

    CSV files carry a header and the columns of ``CSV_LAYOUT``; days are
    replaced as written (dynamic overwrite), so a rerun does not add rows.
    """
    rows = with_day_partitions(df) if "p_year" not in df.columns else df
    if fmt == "parquet":
        write_day_partitioned(rows, path)
        return
    if fmt != "csv":
        raise ValueError(f"unknown format {fmt!r}")
    cols = [F.col(c).alias(name) for c, name in CSV_LAYOUT] + [F.col(p) for p in DAY_PARTITIONS]
    (
        rows.select(*cols)
        .hint("rebalance", *DAY_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(*DAY_PARTITIONS)
        .csv(path)
    )


def write_day_partitioned(df: DataFrame, path: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write rows into day partitions, replacing only the partitions written.

    Rows are first clustered by their partition, so a small day gets one file;
    adaptive execution splits a large day over several tasks. Dynamic overwrite makes a rerun of
    the same rows replace its own output instead of appending to it.
    """
    keys = [*DAY_PARTITIONS, *extra_partitions]
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_batch_days(df: DataFrame, lake_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``<lake>/batch_id=<id>/``, split by day.

    The batch folder is replaced as a whole, so a replayed batch overwrites
    its earlier attempt (including days that attempt wrote) and never adds
    rows; other batches are untouched. Rows are clustered by day first;
    adaptive execution splits the current day, which holds most rows of a live
    stream, over several tasks.
    """
    (
        df.drop("batch_id")
        .hint("rebalance", *DAY_PARTITIONS)
        .write.mode("overwrite")
        .partitionBy(*DAY_PARTITIONS)
        .parquet(f"{lake_path}/batch_id={int(batch_id)}")
    )


def write_merged_batches(rows: DataFrame, lake_path: str) -> None:
    """Write the rows of many batches into the folder of the latest of them, split by day.

    With a folder for each batch, a few late rows in each make nearly as many
    small files as there are batches times days. Here a day has its files once.
    Rows keep their own ``batch_id``, and later batches go on beside them.
    """
    latest = rows.agg(F.max("batch_id")).first()[0]
    write_batch_days(rows.withColumn(OWN_BATCH.name, F.col("batch_id")), lake_path, latest or 0)


def init_lake(spark: SparkSession, path: str) -> None:
    """Create an empty lake folder with the lake schema, so readers find it."""
    spark.createDataFrame([], LAKE_TXNS).write.mode("append").parquet(path)


def read_lake(spark: SparkSession, path: str, after: int | None = None) -> DataFrame:
    """Read a lake folder with its fixed schema; partition values stay text.

    With ``after``, only the batches behind that one; folders of earlier ones are not opened.
    """
    rows = spark.read.schema(T.StructType([*LAKE_TXNS.fields, OWN_BATCH])).parquet(path)
    own = F.coalesce(OWN_BATCH.name, "batch_id")
    if after is not None:
        rows = rows.where((F.col("batch_id") > after) & (own > after))
    return rows.withColumn("batch_id", own).select(*LAKE_TXNS.names)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header, replacing the folder."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def current_lake(spark: SparkSession, path: str) -> str:
    """The folder that holds the lake at ``path`` now: that of its last rewrite, or the lake's own."""
    done = read_if_present(spark, "version bigint", f"{path.rstrip('/')}_rewrites/done")
    latest = None if done is None else done.agg(F.max("version")).first()[0]
    return path if latest is None else f"{path.rstrip('/')}_rewrites/lake_{latest}"


def rewrite_lake(rows: DataFrame, path: str) -> str:
    """Put ``rows`` in place of the lake at ``path``, in day partitions of few files each.

    They go to a new folder beside it. One small file then names that folder
    as the current one, so a stop at any time leaves a whole lake to read, and
    the old files stay.
    """
    spark, version = rows.sparkSession, time.time_ns()
    folder = f"{path.rstrip('/')}_rewrites/lake_{version}"
    rows.hint("rebalance", *DAY_PARTITIONS).write.partitionBy(*DAY_PARTITIONS).parquet(folder)
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}_rewrites/done")
    return folder

"""Batch readers with explicit schemas."""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schemas import CARD_HISTORY, RECORD_COLUMNS, TABLE_SCHEMAS, WIRE_FIELDS
from cardflow.session import apply_settings


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def balance_partitions(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer tasks than cores.

    A large table arrives as many files and row groups, so its scan is
    already parallel and this adds nothing. A table stored as a single row
    group would otherwise be parsed by one task; a round-robin repartition
    shares the parsing among all cores for the price of one small shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_if_present(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from ``data_dir`` with its fixed schema."""
    apply_settings(spark)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return balance_partitions(df) if name in ("txn_messages", "rate_polls") else df


def read_transactions_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read transaction files (CSV with a header) as all-text columns.

    Each file's columns are matched by the wire names in its own header, in any
    order; a missing one reads as null. Text stays as it is, line breaks in
    quoted cells included; an empty cell is null.
    """
    apply_settings(spark)
    lines = spark.read.text(list(paths), lineSep="\n").where("_metadata.file_block_start = 0").select(
        "value", "_metadata.file_path", F.monotonically_increasing_id().alias("place")
    )
    files: dict[str, list[str]] = {}
    for row in lines.groupBy("file_path").agg(F.min_by("value", "place").alias("header")).collect():  # a row for each file
        files.setdefault(row["header"], []).append(row["file_path"])
    records = spark.createDataFrame([], CARD_HISTORY)
    for header, same in files.items():
        # Told which ends its lines have, the reader leaves those within cells alone.
        ends = "\r\n" if header.endswith("\r") else "\n"
        names = next(csv.reader([header.removesuffix("\r")]))
        raw = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
        raw = raw.options(header=True, multiLine=True, escape='"', lineSep=ends).csv(same)
        cell = lambda wire: F.nullif(F.col(f"`{wire}`"), F.lit("")) if wire in names else F.lit(None).cast("string")
        records = records.unionByName(raw.select([cell(wire).alias(name) for wire, name in WIRE_FIELDS]))
    return records


def read_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical transaction file as parsed text rows (all columns strings)."""
    apply_settings(spark)
    df = spark.read.schema(CARD_HISTORY).parquet(table_path(data_dir, "card_history"))
    return balance_partitions(df.select(*RECORD_COLUMNS))

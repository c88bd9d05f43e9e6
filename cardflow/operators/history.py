"""Fraud breakdowns over the historical transaction file, where MCC and errors survive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rates(df: DataFrame, by: Column | str, name: str) -> DataFrame:
    return (
        df.groupBy(F.col(by).alias(name) if isinstance(by, str) else by.alias(name))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.count(F.when(F.col("is_fraud") == 1, F.lit(1))).alias("fraud_count"))
        .withColumn("fraud_rate", F.col("fraud_count").cast("double") / F.col("txn_count").cast("double"))
    )


def fraud_by_mcc(features: DataFrame) -> DataFrame:
    """Fraud rate per merchant category code as written (null is a group)."""
    return _rates(features, "mcc", "mcc")


def fraud_by_chip(features: DataFrame) -> DataFrame:
    """Fraud rate for chip (use_chip exactly 'Yes') and other transactions."""
    return _rates(features, "chip", "chip")


def fraud_by_error(features: DataFrame) -> DataFrame:
    """Fraud rate per reported error; a row counts once per distinct error it lists."""
    pieces = F.array_distinct(
        F.filter(F.transform(F.split("errors", ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")), lambda p: p != "")
    )
    exploded = features.select(F.explode(pieces).alias("error"), "is_fraud")
    return _rates(exploded, "error", "error")

"""The tables that reports read: clean transactions, and a summary of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators.curate import lake_base_rows
from cardflow.operators.reports import daily_summary
from cardflow.schemas import LAKE_TXNS
from cardflow.sources.parted import PartedTable, part_of
from cardflow.sources.sinks import read_lake

DAYS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("txn_count", T.LongType()), T.StructField("fraud_count", T.LongType()),
    T.StructField("amount_usd", T.DecimalType(38, 2)), T.StructField("amount_vnd", T.DecimalType(38, 6)),
    T.StructField("users", T.LongType()), T.StructField("cards", T.LongType()),
])


class ReportTable:
    """One row per business key of a lake, stored once for all reports.

    Its version is the last batch of the lake that it holds. An update rewrites
    only the parts of the days that new rows bring; ``parts`` is fixed when the
    table is made.
    """

    def __init__(self, path: str, parts: int = 16):
        self.table, self.parts = PartedTable(path, LAKE_TXNS), parts

    def update(self, rows: DataFrame, version: int) -> None:
        """Bring in lake rows. Of equal keys the lowest ``seq`` stays, so the order of updates doesn't matter."""
        spark = rows.sparkSession
        known = rows.where(F.col("user_id").isNotNull()).select(*LAKE_TXNS.names, part_of(F.col("txn_date"), self.parts).alias("part"))
        if self.table.version(spark, version) is None:
            self.table.replace(lake_base_rows(known), version)
            return
        touched = [r["part"] for r in known.select("part").distinct().collect()]  # no more than there are parts
        both = self.table.read(spark, touched, before=version).unionByName(known)
        self.table.replace(lake_base_rows(both), version, touched)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop("part")


class Dashboard:
    """A lake's report table and its stored summary of each day, under ``root``."""

    def __init__(self, root: str, parts: int = 16):
        self.report, self.days = ReportTable(f"{root}/transactions", parts), PartedTable(f"{root}/days", DAYS)

    def _new_rows(self, spark: SparkSession, lake_path: str) -> tuple[DataFrame, int | None]:
        done = self.days.version(spark)
        rows = read_lake(spark, lake_path, after=done)
        return rows, rows.agg(F.max("batch_id")).first()[0]

    def refresh(self, spark: SparkSession, lake_path: str) -> DataFrame:
        """Bring both tables up to date with the lake's new batches, and return the summary of the days that changed.

        Only these days are counted anew, from all their rows; ``new_txns`` is
        how many came. A second refresh without new batches returns no rows,
        and one that stopped midway is made up for by the next.
        """
        rows, newest = self._new_rows(spark, lake_path)
        if newest is None:
            return spark.createDataFrame([], DAYS).withColumn("new_txns", F.lit(0).cast("bigint"))
        self.report.update(rows, newest)
        day = F.to_date("event_ts")
        arrived = rows.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).groupBy(day.alias("changed")).agg(
            F.count("*").alias("new_txns")
        ).checkpoint()
        # The span reaches the scan; the join then picks the days.
        span = arrived.agg(F.min("changed").cast("timestamp").alias("first"), F.date_add(F.max("changed"), 1).cast("timestamp").alias("end")).first()
        within = self.report.read(spark).where((F.col("event_ts") >= F.lit(span["first"])) & (F.col("event_ts") < F.lit(span["end"])))
        counted = daily_summary(within.join(arrived, day == F.col("changed"), "left_semi"))
        changed = counted.join(arrived, F.col("day") == F.col("changed")).drop("changed").checkpoint()
        parts = self.report.parts
        fresh = changed.drop("new_txns").withColumn("part", part_of(F.col("day"), parts))
        touched = [r["part"] for r in fresh.select("part").distinct().collect()]  # no more than there are parts
        kept = self.days.read(spark, touched, before=newest).join(changed.select("day"), "day", "left_anti")
        self.days.replace(fresh.unionByName(kept), newest, touched)
        return changed

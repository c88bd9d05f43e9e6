"""Keeping the lake and the tables beside it: repair, report table and daily summary."""

import datetime
import os
import uuid
from pyspark.sql import functions as F

from cardflow.operators.curate import lake_base_rows
from cardflow.operators.reports import daily_summary
from cardflow.schemas import DAY_PARTITIONS, LAKE_TXNS
from cardflow.sources.report_table import Dashboard
from cardflow.sources.sinks import read_lake
from cardflow.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_changed_days_are_summed_again(spark, data_root, scratch):
    lake = read_table(spark, os.path.join(data_root, "sf0.001"), "lake_txns").drop("batch_id")
    # Made up for the test: three batches, the second of which brings nothing that counts.
    batch = F.when(F.col("user_id").isNull(), 1).when(F.col("seq") % 10 == 3, 2).otherwise(0)
    lake = lake.withColumn("batch_id", batch.cast("bigint"))
    path, dashboard = f"{scratch}/lake", Dashboard(f"{scratch}/dashboard", parts=5)
    land = lambda n: lake.where(F.col("batch_id") == n).write.mode("append").partitionBy("batch_id", *DAY_PARTITIONS).parquet(path)
    land(0)
    assert dashboard.refresh(spark, path).count() > 0
    land(1)
    assert dashboard.refresh(spark, path).count() == 0
    land(2)
    changed = dashboard.refresh(spark, path)
    whole = daily_summary(lake_base_rows(read_lake(spark, path)))
    days = lake.where("batch_id = 2 and user_id is not null and event_ts is not null").select(F.to_date("event_ts").alias("day")).distinct()
    assert 0 < changed.count() < whole.count()
    assert same(changed.drop("new_txns"), whole.join(days, "day", "left_semi"))
    assert same(dashboard.days.read(spark).drop("part"), whole)
    assert same(dashboard.report.read(spark), lake_base_rows(read_lake(spark, path)).select(*LAKE_TXNS.names))
    assert dashboard.refresh(spark, path).count() == 0

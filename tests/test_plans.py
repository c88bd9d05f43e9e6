import os

import pytest

from cardflow.operators.curate import lake_base_rows
from cardflow.plans import lake_reports, transactions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(transactions.curate_transaction_rows(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<seq:bigint,ingest_ts:timestamp,value:binary>" in plan
    lake_plan = _plan(lake_reports.lake_partition_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<is_fraud_flag:int,batch_id:bigint,p_year:string,p_month:string,p_day:string>" in lake_plan


def test_report_reads_only_its_own_columns_of_the_settled_lake(spark, data_root):
    plan = _plan(lake_reports.fraud_by_hour(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<is_fraud_flag:int,event_ts:timestamp>" in plan and "Window" not in plan


def test_changed_lake_is_settled_again(spark, data_root, scratch):
    lake = spark.read.parquet(os.path.join(data_root, "odd", "lake_txns.parquet"))
    path = f"{scratch}/lake_txns.parquet"
    lake.limit(50).write.parquet(path)
    before = lake_reports.base_rows(spark, scratch).count()
    lake.write.mode("append").parquet(path)
    after = lake_reports.base_rows(spark, scratch)
    assert before <= 50 < after.count() and after.exceptAll(lake_base_rows(lake.union(lake.limit(50)))).isEmpty()

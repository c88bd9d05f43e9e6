import uuid

from pyspark.sql import functions as F
from cardflow.sources.sinks import CSV_LAYOUT, write_partitioned
from cardflow.sources.tables import read_table


def test_csv_layout_round_trip(spark, sf_small, scratch):
    lake = read_table(spark, sf_small, "lake_txns").filter(F.col("user_id").isNotNull())
    path = f"{scratch}/csv"
    write_partitioned(lake, path, fmt="csv")
    back = spark.read.option("header", True).csv(path)
    assert back.columns[: len(CSV_LAYOUT)] == [name for _, name in CSV_LAYOUT]
    assert back.count() == lake.count()
    got = back.select(F.sum(F.col("Amount_USD").cast("decimal(38,2)"))).first()[0]
    assert got == lake.select(F.sum("amount_usd")).first()[0]

"""Feed-health monitoring over the transaction changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.operators.messages import with_decoded
from cardflow.schemas import TXN_MESSAGES
from cardflow.sources.streams import read_file_stream


def reject_monitor(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per arrival hour, messages received and how many could not be decoded.

    Messages can arrive out of order, so no watermark drops late ones; the
    state is one row for each hour since the stream began. Each micro-batch
    appends the windows it changed (update mode) under its batch id; the
    current table is each window's newest row.
    """
    updates = f"{root}/reject_monitor_updates"
    stream = with_decoded(read_file_stream(spark, source, TXN_MESSAGES, max_files_per_trigger))
    per_hour = (
        stream.groupBy(F.window("ingest_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count("_reason").alias("rejected"))
    )
    result = per_hour.select(F.col("w.start").alias("window_start"), "messages", "rejected")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    (
        result.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoints/monitor")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = "window_start timestamp, messages bigint, rejected bigint, batch_id bigint"
    rows = spark.read.schema(schema).parquet(updates)
    newest = F.max("batch_id").over(Window.partitionBy("window_start"))
    current = rows.withColumn("_n", newest).filter(F.col("batch_id") == F.col("_n"))
    return current.select(
        "window_start",
        "messages",
        "rejected",
        (F.col("rejected").cast("double") / F.col("messages").cast("double")).alias("reject_rate"),
    )

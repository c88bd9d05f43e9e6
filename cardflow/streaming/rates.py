"""Rate changelog streams: the valid-quote history and the current rate per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators.rates import latest_rates, valid_quotes
from cardflow.schemas import RATE_MESSAGES
from cardflow.sources.streams import read_file_stream

QUOTE_SCHEMA = "seq bigint, ingest_ts timestamp, currency string, rate decimal(18,4), quote_ts timestamp"


def ingest_rate_stream(
    spark: SparkSession,
    source: str,
    history_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Validate the changelog from its first message and append valid quotes to a history table.

    The file sink records each committed batch in its own log, so a restart
    from the checkpoint neither loses nor repeats quotes. Invalid messages
    are dropped by ``valid_quotes`` and never stop the stream.
    """
    stream = read_file_stream(spark, source, RATE_MESSAGES, max_files_per_trigger)
    writer = (
        valid_quotes(stream)
        .writeStream.format("parquet")
        .option("path", history_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_rate_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(QUOTE_SCHEMA).parquet(history_path)


def maintain_latest_rates(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep a table of the current rate per currency up to date from the changelog.

    A streaming aggregation (latest by seq per currency) keeps one row of
    state per currency; after every micro-batch the whole small table is
    rewritten, so readers always see a consistent current rate.
    """
    stream = read_file_stream(spark, source, RATE_MESSAGES, max_files_per_trigger)
    current = latest_rates(valid_quotes(stream)).select("currency", "rate", "seq", "ingest_ts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = current.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query

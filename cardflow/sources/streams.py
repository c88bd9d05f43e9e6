"""Streaming readers.

The transaction and rate changelogs arrive as a Kafka topic, or as a folder
of Parquet files landed in arrival order and read with a fixed schema.
``max_files_per_trigger`` caps the work of one micro-batch, the way an offset
cap does on a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path``.

    ``path`` is a folder of landed files or one file, whatever its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Spark streams a folder, or whatever a pattern matches. With {}, which stands for no text,
    # the path is a pattern that matches only itself, be it a file or a folder.
    return reader.parquet(path.rstrip("/") + "{}")


# How many partitions a topic will ever have, at most. Keep it unchanged, or numbers repeat.
MOST_PARTITIONS = 1024


def number_messages(records: DataFrame) -> DataFrame:
    """Kafka records as ``seq, ingest_ts, key, value`` rows, as the landed files have them.

    ``seq`` is unique over the topic and rises within each partition: the
    offset, then the partition.
    """
    seq = F.col("offset") * F.lit(MOST_PARTITIONS).cast("long") + F.col("partition")
    return records.select(seq.alias("seq"), F.col("timestamp").alias("ingest_ts"), "key", "value")


def read_topic_stream(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic's records from the first; needs Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **{"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def read_transaction_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction changelog as a stream of ``seq, ingest_ts, value`` rows."""
    from cardflow.schemas import TXN_MESSAGES

    return read_file_stream(spark, source, TXN_MESSAGES, max_files_per_trigger)


def read_rate_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rate changelog as a stream of ``seq, ingest_ts, key, value`` rows, from its first message."""
    from cardflow.schemas import RATE_MESSAGES

    return read_file_stream(spark, source, RATE_MESSAGES, max_files_per_trigger)

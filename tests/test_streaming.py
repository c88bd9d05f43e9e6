import os
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardflow.operators import messages, rates
from cardflow.operators.curate import curate, dedupe_transactions
from cardflow.schemas import LAKE_ROW_COLUMNS, RATE_MESSAGES
from cardflow.sources.streams import read_file_stream
from cardflow.sources.tables import read_table
from cardflow.streaming.rates import ingest_rate_stream, read_rate_history


def _land(folder, source, chunks):
    """Split a table into ``chunks`` files by arrival order, landed one after another."""
    table = pq.read_table(source).sort_by("seq")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(chunks):
        part = table.slice(i * n // chunks, (i + 1) * n // chunks - i * n // chunks)
        path = os.path.join(folder, f"chunk_{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def _expected(spark, sf_dir, history):
    m = read_table(spark, sf_dir, "txn_messages")
    rows = dedupe_transactions(curate(messages.decode_transactions(m)))
    quotes = read_rate_history(spark, history)
    return rates.convert_as_of(rows, quotes, on="ingest_ts").select(*LAKE_ROW_COLUMNS, "seq")


@pytest.fixture(scope="module")
def history(spark, sf_small):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{root}/rate_history"
    ingest_rate_stream(spark, f"{sf_small}/rate_messages.parquet", path, f"{root}/ck")
    return path


def test_rate_stream_equals_batch(spark, sf_small, history):
    stream = read_rate_history(spark, history)
    batch = rates.valid_quotes(read_table(spark, sf_small, "rate_messages"))
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_table_stored_as_folder_or_file_streams_whole(spark, scratch):
    quotes = [(i, None, None, b'{"currency": "USD"}') for i in range(7)]
    rows = spark.createDataFrame(quotes, RATE_MESSAGES).withColumn("ingest_ts", F.timestamp_seconds("seq"))
    rows.repartition(3).write.parquet(f"{scratch}/many/rate_messages.parquet")
    pq.write_table(rows.toArrow(), f"{scratch}/rate_messages.parquet")
    for n, path in enumerate([f"{scratch}/many/rate_messages.parquet", f"{scratch}/rate_messages.parquet"]):
        stream = read_file_stream(spark, path, RATE_MESSAGES)
        writer = stream.writeStream.option("path", f"{scratch}/out{n}").option("checkpointLocation", f"{scratch}/ck{n}")
        writer.trigger(availableNow=True).start().awaitTermination()
        assert sorted(r["seq"] for r in spark.read.schema(RATE_MESSAGES).parquet(f"{scratch}/out{n}").collect()) == list(range(7))


def test_reject_monitor_across_batches_equals_batch(spark, sf_small, scratch):
    from cardflow.streaming.monitor import reject_monitor

    landing = f"{scratch}/landing"
    _land(landing, f"{sf_small}/txn_messages.parquet", 4)
    got = reject_monitor(spark, landing, f"{scratch}/monitor", max_files_per_trigger=1)
    m = read_table(spark, sf_small, "txn_messages")
    bad = messages.quarantine_messages(m).select("seq", F.lit(1).alias("bad"))
    want = (
        m.join(bad, "seq", "left")
        .groupBy(F.date_trunc("hour", "ingest_ts").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count("bad").alias("rejected"))
    )
    assert got.select("window_start", "messages", "rejected").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("window_start", "messages", "rejected")).count() == 0

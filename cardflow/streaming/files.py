"""The transaction history, loaded from CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.schemas import CARD_HISTORY
from cardflow.session import shared_dir
from cardflow.sources.tables import read_if_present, read_transactions_csv

# What Spark tells about a file; its content isn't read here.
FILE = "path string, modificationTime timestamp, length bigint, content binary"


def load_transaction_files(spark: SparkSession, folder: str, root: str, files_at_a_time: int = 1000) -> DataFrame:
    """Append the records of new files in ``folder`` to the history table under ``root``, and return the table.

    The stream's checkpoint remembers which files were loaded. Each batch of
    files has its own folder in the table and replaces it when repeated, so a
    stop loses no record and repeats none.
    """
    shared_dir(spark)
    table = f"{root}/history"

    def load(files: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in files.collect()]  # at most files_at_a_time
        if paths:
            read_transactions_csv(files.sparkSession, *paths).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    landed = spark.readStream.format("binaryFile").schema(FILE).option("maxFilesPerTrigger", files_at_a_time).load(folder)
    query = landed.select("path").writeStream.foreachBatch(load).option("checkpointLocation", f"{root}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    found = read_if_present(spark, CARD_HISTORY, table)
    return spark.createDataFrame([], CARD_HISTORY) if found is None else found.select(*CARD_HISTORY.names)

"""Cutting a corpus into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import written

# Sorting happens in this many cells of about equal size, however large the
# corpus or one source of it is.
CELLS = 4096


def interleave_shards(docs: DataFrame, shards: int = 8, seed: int = 29) -> DataFrame:
    """Assign every document to a shard and to a place within it.

    The documents of each source are shuffled by a seeded hash and ranked. A
    document's fraction is its rank over the size of its source, so sorting
    all documents by it spreads every source evenly over the order, which is
    then cut into ``shards`` runs whose lengths differ by one at most.

    Both orders are total, so a rerun gives the same shards. Ranks come from
    counts per cell plus the rank within the cell; a source that holds most
    rows is spread over all cells. Null is a source of its own; null text has
    size 1 and checksum null. Rows repeated in full get places of their own.

    Returns ``doc_id, source, size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (from 0, without gaps).
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        place.alias("place"),
        F.shiftrightunsigned(place, 52).cast("int").alias("cell"),
    )
    up_to = Window.partitionBy("source").orderBy("cell")
    counts = (
        docs.select("source", F.shiftrightunsigned(place, 52).cast("int").alias("cell"))
        .groupBy("source", "cell").agg(F.count("*").alias("n"))
        .select(
            F.col("source").alias("c_source"), F.col("cell").alias("c_cell"),
            (F.sum("n").over(up_to) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy("source")).alias("of"),
        )
    )
    in_cell = Window.partitionBy("source", "cell").orderBy("place", "doc_id", "text_crc32", "size")
    rank = F.col("before") + F.row_number().over(in_cell) - 0.5
    ranked = written(
        rows.join(counts, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("cell") == F.col("c_cell")))
        .withColumn("fraction", rank / F.col("of"))
        .select("doc_id", "source", "size", "text_crc32", "place", "fraction",
                F.floor(F.col("fraction") * CELLS).cast("int").alias("cell")),
        "interleaved",
    )
    cuts = (
        ranked.groupBy("cell").agg(F.count("*").alias("n"))
        .select(
            F.col("cell").alias("c_cell"),
            (F.sum("n").over(Window.orderBy("cell")) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy()).alias("of"),
        )
    )
    in_order = Window.partitionBy("cell").orderBy(
        "fraction", F.col("source").asc_nulls_last(), "place", "doc_id", "text_crc32", "size"
    )
    n = F.lit(shards)
    return (
        ranked.join(cuts, F.col("cell") == F.col("c_cell"))
        .withColumn("position", F.col("before") + F.row_number().over(in_order) - 1)
        .withColumn("shard", F.floor(F.col("position") * n / F.col("of")).cast("int"))
        .withColumn("slot", F.col("position") - F.ceil(F.col("shard") * F.col("of") / n))
        .select("doc_id", "source", "size", "text_crc32", "shard", "slot")
    )

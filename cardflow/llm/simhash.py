"""Near-duplicate documents by SimHash."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardflow.llm.common import words_of, written
from cardflow.llm.components import components

# Shingles whose bits are counted at a time; bounds memory for very long texts.
CHUNK = 1 << 16
# Fingerprints are compared by the bit counts of their 2-bit segments.
SEGMENTS = 32


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text.

    Words are lower-cased in A-Z. A bit is 1 if more than half of the shingles
    have it in their XXH64 (seed 42), repeats counted. A text of fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    total = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if total > 1 else [b" ".join(words)]
    hashes, votes = map(xxh64_intdigest, shingles, repeat(42)), np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, CHUNK), "<u8")):
        votes += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column, as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _bit_counts(bits: Column) -> Column:
    """The number of set bits in each 2-bit segment, in the segment's place."""
    low = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(bits, 1)
    two = F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(low), 1)
    return two.bitwiseOR(bits.bitwiseXOR(upper).bitwiseAND(low))


def _cells_around(counts: Column) -> Column:
    """The grid cell of a bit-count vector and all at Manhattan distance 1."""
    flip = lambda bits, i: counts.bitwiseXOR(F.shiftleft(F.lit(bits).cast("long"), 2 * i))
    around = []
    for i in range(SEGMENTS):
        here = F.shiftrightunsigned(counts, 2 * i).bitwiseAND(F.lit(3))
        around += [F.when(here < 2, flip(1, i)), F.when(here > 0, flip(3, i))]
    return F.array_compact(F.array(counts, *around))


def _bits_around(bits: Column) -> Column:
    """A fingerprint and all that differ from it in one bit."""
    flips = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    return F.array(bits, *[bits.bitwiseXOR(F.lit(f)) for f in flips])


def _spread(rows: DataFrame) -> DataFrame:
    """The rows, dealt out evenly: they are few and small, but each is about to become some fifty."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _sharing(rows: DataFrame, cells: Column) -> DataFrame:
    """The rows that have a cell in common with another row."""
    placed = rows.withColumn("cell", F.explode(cells))
    shared = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    return placed.join(shared, "cell", "left_semi").select(*rows.columns).distinct()


def grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_key`` (a hash), ``fingerprint`` and ``group``, the lowest fingerprint that links lead to."""
    prints = written(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
        "simhash",
    )
    distinct = _spread(prints.select("fingerprint").distinct())
    possible = written(_sharing(distinct, _cells_around(_bit_counts(F.col("fingerprint")))), "simhash-candidates")
    around = _spread(possible).select("fingerprint", F.explode(_bits_around(F.col("fingerprint"))).alias("value"))
    links = (
        around.groupBy("value").agg(F.collect_list("fingerprint").alias("near"), F.min("fingerprint").alias("lowest"))
        .where(F.size("near") > 1)
        .select(F.explode("near").alias("fingerprint"), "lowest")
    )
    return prints.join(components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "text_key", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents link when their fingerprints differ in two bits or fewer, and
    groups are what links connect. Only distinct fingerprints are compared:

    1. A fingerprint maps to its bit counts per 2-bit segment. Two bits change
       these counts by a Manhattan distance of two at most, so linked
       fingerprints share a grid cell within distance one of both. Joining on
       the cells leaves only fingerprints with a possible partner.
    2. Those are verified exactly: two fingerprints differ in at most two bits
       if and only if one 64-bit value is within one bit of both. At most 65
       fingerprints lie around a value; each is linked to their first.

    No step lists the pairs within a group, so large groups cost no more than
    small ones. Null and empty texts share fingerprint 0. Returns ``doc_id,
    fingerprint`` (long) and ``component_id``, the group's smallest doc_id; it
    is null where the whole group has no doc_id.
    """
    rows = grouped(docs, shingle_words)
    first = rows.groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, F.col("group") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id.

    Rows without a doc_id come last. Of different texts under one doc_id, a
    hash of the text decides. Of rows repeated with doc_id and text, any one stays.
    """
    rows = written(grouped(docs, shingle_words), "near-copies")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = rows.groupBy(F.col("group").alias("of")).agg(F.min(place).alias("first"))
    placed = rows.join(first, F.col("group") == F.col("of")).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), place.eqNullSafe(F.col("first")).alias("stays")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    kept = docs.join(written(placed.where("not stays").drop("stays"), "copies"), same, "left_anti")
    repeated = written(
        placed.where("stays").groupBy("_doc", "_key").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-rows"
    )
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    )

"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import free_name, unit_hash, word_count, written


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How much each source contributes to the mix.

    ``sizes`` has one row per source with its ``source_size``. Sources in code
    point order, null last, take ``weights`` in turn and divide ``share``
    times the total size by weight. No source gives more than ``most`` times
    its size; what it can't give goes to the others by weight.

    A source is full when the level (size per weight) reached by all sources
    not filled before it is at least its own; so one pass in the order of
    those levels settles who is full. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = (
        sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_most", F.col("source_size") * float(most))
        .withColumn("_level", F.col("_most") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * float(share))
        .withColumn("_given", F.sum("_most").over(by_level) - F.col("_most"))
        .withColumn("_open", F.sum("_weight").over(everything) - F.sum("_weight").over(by_level) + F.col("_weight"))
        .withColumn("_full", (F.col("_total") - F.col("_given")) >= F.col("_level") * F.col("_open"))
    )
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_most")).otherwise(left * F.col("_weight") / open_weight)
    return ranked.select("source", "source_size", target.alias("target"))


def repetition_rates(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """Every document with how often the mix takes it.

    Adds one struct column ``mix`` (``mix_`` if that name is taken) with
    ``size`` (words), ``source_size``, ``target`` (of the source, in words) and
    ``copies``: the whole part of target / source_size, and one more with a
    probability equal to the fraction. That draw hashes the seed and the
    doc_id, so reruns agree. Null text has size 0; null is a source of its
    own; a source without words gives no copies.
    """
    name = free_name(docs, "mix")
    sized = docs.withColumn(name, word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum(name).alias("source_size"))
    # Written first, so Spark knows the size and only shuffles the texts if the sources are too many to broadcast.
    targets = written(source_targets(sizes, weights, share, most), "source-targets").withColumnRenamed("source", "_source")
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t._source")))
    rate = F.when(F.col("t.source_size") > 0, F.col("t.target") / F.col("t.source_size")).otherwise(F.lit(0.0))
    copies = F.floor(rate) + (unit_hash(seed, F.col("d.doc_id")) < rate - F.floor(rate)).cast("long")
    mix = F.struct(
        F.col(f"d.{name}").alias("size"), F.col("t.source_size").alias("source_size"),
        F.col("t.target").alias("target"), copies.alias("copies"),
    )
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns], mix.alias(name))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as many times as ``repetition_rates`` says."""
    rated = repetition_rates(docs, **options)
    name = rated.columns[-1]
    turn = free_name(rated, "turn")
    copies = F.col(f"{name}.copies").cast("int")
    return rated.withColumn(turn, F.explode(F.array_repeat(F.lit(0), copies))).select(*[F.col(f"`{c}`") for c in docs.columns])

"""Hard negatives: vectors of another label that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import written

# Rows and anchors whose scores a task computes at a time.
ROWS, ANCHORS = 4096, 512
LOWEST = np.iinfo(np.int64).min


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows ``vec_id, label, vector``, with components as whole numbers; rows with anything missing are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows of each task in blocks of ``size``, a row each."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch[i : i + size]
                width = max(map(len, part["vector"]))
                matrix = np.stack([np.pad(v, (0, width - len(v))) for v in part["vector"]]).astype("<i8")
                extra = {c: [part[c].to_numpy()] for c in part.columns.difference(["vec_id", "label", "vector"])}
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy()], "labels": [part["label"].to_numpy()], "width": width, "matrix": [matrix.tobytes()], **extra})

    limits = ", limits array<array<long>>" if "limits" in rows.columns else ""
    return rows.mapInPandas(packed, f"ids array<long>, labels array<long>, width int, matrix binary{limits}")


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors; missing components at the end count as 0."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    # Below 2**53 floating-point sums are exact, and much faster.
    return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64) if largest < 2**53 else anchors @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor the ``most`` highest scores, one after the other; columns are in order of vec_id, so ties go to the smaller."""
    every = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        at = scores.argmax(axis=1)
        found = scores[every, at]
        left = found > LOWEST
        if not left.any():
            return
        yield np.flatnonzero(left), ids[at[left]], found[left]
        scores[every, at] = LOWEST


def _met(anchors: DataFrame, rows: DataFrame, most: int, same_label: bool) -> DataFrame:
    """Each anchor's best rows of its own label, or of other labels in each slot of scores.

    Every block of anchors meets every block of rows. A block gives ``most``
    rows for each anchor and slot, and a task thins them again before they are
    sent.
    """

    def meet(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pairs:
            for p in batch.itertuples(index=False):
                ids, labels = np.asarray(p.ids), np.asarray(p.labels)
                order = np.argsort(ids, kind="stable")
                ids, labels = ids[order], labels[order]
                rows = np.frombuffer(p.matrix, "<i8").reshape(len(ids), p.width)[order]
                anchors = np.frombuffer(p.a_matrix, "<i8").reshape(len(p.a_ids), p.a_width)
                a_ids, a_labels = np.asarray(p.a_ids), np.asarray(p.a_labels)
                scores, same = _scores(anchors, rows), a_labels[:, None] == labels
                if same_label:
                    slots = [(0, same & (a_ids[:, None] != ids))]
                else:
                    # Slot i holds the scores up to limit i and above limit i + 1.
                    limits = np.stack([np.asarray(x) for x in p.a_limits])
                    slot = (scores[:, :, None] <= limits[:, None, :]).sum(axis=2) - 1
                    slots = [(i, ~same & (slot == i)) for i in range(limits.shape[1])]
                found = [
                    pd.DataFrame({"anchor_id": a_ids[at], "slot": i, "vec_id": row, "score": score})
                    for i, mask in slots for at, row, score in _best(np.where(mask, scores, LOWEST), ids, most)
                ]
                if found:
                    yield pd.concat(found)

    pairs = rows.crossJoin(anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]))
    found = pairs.mapInPandas(meet, "anchor_id long, slot int, vec_id long, score long")
    first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a little lower.

    A score is the inner product with the anchor, of components multiplied by
    ``scale`` and rounded down. An anchor's positives are its ``positives``
    best other rows with its label. For each, the first ``negatives`` rows of
    other labels that score between ``low`` and ``high`` percent of it are
    returned. Higher scores come first; of equal ones the smaller ``vec_id``.

    The windows of an anchor's positives overlap. Their upper limits cut the
    scores into disjoint slots, and only the best rows of each slot are kept.
    What a window holds below its upper limit is then the best of its own slot
    and all lower ones, as far as they reach its lower limit.

    ``vectors`` has ``vec_id`` (unique), ``label`` and ``embedding``; rows with
    a null in any of them, or a component that is null or not finite, take no
    part. Shorter vectors count as filled up with zeros. Scores have to fit in
    64 bits. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; a positive whose window is empty has no row.
    """
    whole = _whole_vectors(vectors, scale)
    rows = written(_blocks(whole, ROWS), "vector-blocks")
    chosen = _whole_vectors(vectors.where(is_anchor), scale)
    near = _met(written(_blocks(chosen, ANCHORS), "anchor-blocks"), rows, positives, same_label=True)
    near = written(
        near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")), "positives"
    )
    # Rounded down, in whole numbers.
    limits = F.transform("positives.score", lambda s: F.call_function("div", s * high - F.pmod(s * high, F.lit(100)), F.lit(100)))
    limits = F.concat(limits, F.array_repeat(F.lit(LOWEST), positives - F.size("positives")))
    limited = chosen.join(near.select("anchor_id", limits.alias("limits")), F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _met(written(_blocks(limited, ANCHORS), "limited-anchors"), rows, negatives, same_label=False)
    slots = found.groupBy(F.col("anchor_id").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "slot"))).alias("found")
    )
    window = F.filter(
        F.slice(F.filter("found", lambda n: n["slot"] >= F.col("i")), 1, negatives),
        lambda n: -n["below"] * 100 >= F.col("p.score") * low,
    )
    return (
        near.join(slots, F.col("anchor_id") == F.col("of"))
        .select("anchor_id", "found", F.posexplode("positives").alias("i", "p"))
        .select("anchor_id", "p", F.posexplode(window).alias("nth", "n"))
        .select(
            "anchor_id", F.col("p.vec_id").alias("positive_id"), (F.col("nth") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"),
            F.col("p.score").alias("positive_score"), (-F.col("n.below")).alias("negative_score"),
        )
    )

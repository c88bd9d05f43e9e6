"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """Lowest reachable node of every node that has an edge.

    ``edges`` has two columns of node numbers, in either direction, repeats
    and loops allowed. Two steps alternate until nothing changes: every node
    links its higher neighbours to the lowest node it knows, then its lower
    ones. The graph turns into stars in a number of rounds that grows with the
    logarithm of its size; no step holds a component in one task. Each round
    is written to the shared folder, which cuts the lineage. Returns ``node,
    component``, and no rows for no edges.
    """
    a, b = edges.columns
    now = written(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "edges"
    )
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        state = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        far = both.where("b > a").join(lowest, F.col("a") == F.col("n")).select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")
        )
        far = far.where("a > b").distinct()
        lowest = far.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        near = far.join(lowest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = written(
            near.unionByName(lowest.select(F.col("n").alias("a"), F.col("m").alias("b"))).where("a > b").distinct(),
            "edges",
        )

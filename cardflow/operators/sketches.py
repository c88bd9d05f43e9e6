"""Approximate aggregates that stay cheap over the whole lake.

All are Spark's own mergeable summaries, filled map-side: HyperLogLog
sketches for distinct counts, Greenwald-Khanna summaries for quantiles, and a
frequent-items sketch for heavy hitters. Their size is bounded by the asked
precision, not by the number of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by, values, lg_k: int = 14, name: str = "est") -> DataFrame:
    """Estimated distinct combinations of ``values`` per ``by``, and the exact row count.

    Null counts as a value. The relative standard error is about
    1 / sqrt(2 ** ``lg_k``), 0.8% by default; a sketch starts with a few bytes,
    so groups with few values stay small and nearly exact.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*values), F.lit(lg_k))
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).alias(name), F.count(F.lit(1)).alias("txn_count"))


def approx_quantiles(df: DataFrame, by, value: str, fractions=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``by``: rank error at most n / ``accuracy``."""
    q = F.percentile_approx(value, list(fractions), accuracy)
    names = [f"p{round(f * 100)}" for f in fractions]
    out = df.groupBy(*by).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, item: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Items holding at least ``support`` of all rows, with estimated counts.

    Every item with true share >= support is returned, none with share below
    support - 2*error, and each estimate is off by at most error * N. Null is
    no item, but its rows count in N.
    """
    # A frequent-items sketch with room for m items errs by at most 3.5 / m of the rows.
    tracked = math.ceil(3.5 / error)
    most = math.floor(1 / (support - 2 * error)) + 1  # items that can reach the threshold, and null
    found = df.select(F.col(item).alias("item")).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top")
    )
    return (
        found.select("total", F.explode("top").alias("top"))
        .filter(F.col("top.item").isNotNull() & (F.col("top.count") >= F.lit(support - error) * F.col("total")))
        .select(F.col("top.item").alias(item), F.col("top.count").alias("count_est"))
    )

import random

from pyspark.sql import functions as F

from cardflow.operators import sketches


def test_heavy_hitters_guarantees(spark):
    rnd = random.Random(1)
    # A hot merchant with a third of the rows, a band near the 1% threshold, and a long tail.
    items = ["hot"] * 30000 + [f"mid{i}" for i in range(8) for _ in range(1000 + 30 * i)]
    items += [f"tail{rnd.randint(0, 5000)}" for _ in range(60000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "merchant string").repartition(16)
    n = len(items)
    exact = {r[0]: r[1] for r in df.groupBy("merchant").count().collect()}
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "merchant").collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - exact[m]) <= 0.001 * n


def test_quantiles_rank_error(spark):
    vals = list(range(1, 2001))
    df = spark.createDataFrame([("A", float(v)) for v in vals], "state string, amount double")
    row = sketches.approx_quantiles(df, ["state"], "amount").first()
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert abs(row[name] - q * 2000) <= 0.01 * 2000
    assert row.n == 2000
    assert df.select(F.lit(1)).count() == 2000


def test_heavy_hitters_of_no_rows_and_nulls(spark):
    df = spark.createDataFrame([(None,)] * 60 + [("a",)] * 40, "merchant string")
    assert [tuple(r) for r in sketches.heavy_hitters(df, "merchant").collect()] == [("a", 40)]
    assert sketches.heavy_hitters(df.limit(0), "merchant").collect() == []


def test_distinct_estimates_stay_within_five_percent(spark):
    cards = [(m, f"u{i % n}", None if i % n == 0 else str(i % 3)) for m, n in (("big", 20000), ("small", 7)) for i in range(2 * n)]
    df = spark.createDataFrame(cards, "merchant string, user string, card string").repartition(8)
    exact = {m: len({c for c in cards if c[0] == m}) for m in ("big", "small")}
    for r in sketches.approx_distinct(df, ["merchant"], ["user", "card"]).collect():
        assert abs(r.est - exact[r.merchant]) <= 0.05 * exact[r.merchant]
        assert r.txn_count == sum(c[0] == r.merchant for c in cards)

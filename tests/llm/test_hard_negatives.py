import math
import random

import pytest
from pyspark.sql import functions as F

from cardflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long, slot int"


def by_hand(rows, step, positives=5, negatives=3):
    rows = [
        (i, l, [math.floor(256 * x) for x in v]) for i, v, l, *_ in rows
        if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, label, v in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, l) for i, l, w in rows if i != anchor)
        for p, near, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(anchor, near, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(window)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 512), (7, 3)])
def test_same_as_by_hand(spark, monkeypatch, blocks):
    """Ties, repeated vectors, few positives, and rows that can't take part."""
    monkeypatch.setattr(hard_negatives, "ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = random.Random(2)
    vectors = [[rng.choice([-0.5, 0.25, 0.5, 0.9, 1.0]) for _ in range(6)] for _ in range(40)]
    rows = [(i, rng.choice(vectors), rng.choice([0, 0, 0, 1, 2]), 1, 2) for i in range(150)]
    rows += [(150, None, 1, 1, 2), (155, vectors[0], None, 1, 2), (160, [float("nan")] * 6, 0, 1, 2), (165, [None] * 6, 0, 1, 2),
             (170, [float("inf")] * 6, 0, 1, 2), (175, vectors[1], 9, 1, 2)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    want = by_hand(rows, 5)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == want


def test_no_vectors(spark):
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert found.count() == 0

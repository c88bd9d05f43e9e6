import random

import numpy as np


def least_cost(points, k, starts=60):
    """The lowest within-cluster sum of squares of many plain k-means runs."""
    rng, best = np.random.default_rng(3), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.stack([points[near == j].mean(axis=0) if (near == j).any() else centres[j] for j in range(k)])
        best = min(best, ((points - centres[near]) ** 2).sum())
    return best


def test_segment_drift_shares_sum_to_one(spark, sf_small):
    from cardflow.plans.history import segment_drift

    rows = segment_drift(spark, sf_small).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r)
    for day_rows in by_day.values():
        assert abs(sum(r.share for r in day_rows) - 1.0) < 1e-9
        for r in day_rows:
            assert abs(r.share_change - (r.share - r.history_share)) < 1e-12
    history = {r.pseudo_user: r.history_share for r in rows}
    assert abs(sum(history.values()) - 1.0) < 1e-9 and set(history) <= {0, 1, 2, 3}

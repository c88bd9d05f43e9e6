from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardflow.functions.cleaning import parse_amount
from cardflow.operators.curate import keep_first

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.decimals(min_value=-99999, max_value=99999, places=3, allow_nan=False), min_size=1, max_size=40))
def test_amount_text_rounds_half_away_from_zero(spark, values):
    texts = [f"${v}" for v in values]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_amount("t")).collect()]
    assert got == [v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]


KEYS = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["1", "01", None]), st.integers(0, 3))


@SETTINGS
@given(st.lists(KEYS, min_size=1, max_size=60))
def test_keep_first_is_lowest_seq_and_idempotent(spark, keys):
    rows = [(k[0], k[1], k[2], seq) for seq, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "u string, m string, x int, seq bigint")
    once = keep_first(df, ["u", "m", "x"], ["seq"])
    want = {}
    for u, m, x, seq in rows:
        want.setdefault((u, m, x), seq)
    assert sorted(r.seq for r in once.collect()) == sorted(want.values())
    assert sorted(r.seq for r in keep_first(once, ["u", "m", "x"], ["seq"]).collect()) == sorted(want.values())


T0 = datetime(2024, 5, 1, 23, 0)
STEPS = st.lists(st.sampled_from([0, 1, 30, 59, 60, 61, 120, 1439, 1440, 3000]), min_size=1, max_size=30)


def _brute(rows, gap):
    by = {}
    for u, t, f in rows:
        by.setdefault(u, []).append((t, f))
    out = []
    for u, items in by.items():
        items.sort()
        cur = [items[0]]
        for it in items[1:]:
            if it[0] - cur[-1][0] <= gap:
                cur.append(it)
            else:
                out.append((u, cur))
                cur = [it]
        out.append((u, cur))
    return sorted((u, c[0][0], c[-1][0], len(c), sum(f for _, f in c)) for u, c in out if len(c) >= 3)

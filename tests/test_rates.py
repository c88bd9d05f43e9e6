import random
from datetime import datetime, timedelta
from decimal import Decimal


from cardflow.operators import rates

T0 = datetime(2024, 1, 5, 9, 0)


def _messages(spark, values):
    rows = [(i, T0 + timedelta(minutes=5 * i), b"USD", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, ingest_ts timestamp, key binary, value binary")


def test_valid_quotes_rules(spark):
    # Messages made up for the test, one per validity rule.
    values = [
        b'{"currency": "USD", "rate": 0}', b'{"currency": "USD", "rate": -1}', b'{"currency": "USD", "rate": null}',
        b'{"currency": "USD", "rate": "abc"}', b'{"currency": "USD", "rate": "NaN"}', b"not json",
        b'{"currency": "USD", "rate": "25100"}', b'{"currency": "USD"}', b'{"rate": 25410.12345}',
        b'{"currency": "EUR", "rate": 27000, "timestamp": "2024-01-05 09:00:00"}', b'{"rate": NaN}',
    ]
    got = {r.seq: r for r in rates.valid_quotes(_messages(spark, values)).collect()}
    assert sorted(got) == [6, 7, 8, 9]
    assert got[6].rate == Decimal("25100.0000") and got[7].rate == Decimal("25000.0000")
    assert got[8].currency == "USD" and got[8].rate == Decimal("25410.1235")
    assert got[9].currency == "EUR" and got[9].quote_ts == datetime(2024, 1, 5, 9, 0)


def test_latest_is_by_arrival_not_stamp(spark):
    values = [b'{"rate": 1, "timestamp": "2024-01-05T10:00:00"}', b'{"rate": 2, "timestamp": "2024-01-05T08:00:00"}']
    latest = rates.latest_rates(rates.valid_quotes(_messages(spark, values))).collect()
    assert [(r.currency, r.rate) for r in latest] == [("USD", Decimal("2.0000"))]


def _brute_rate(quotes, t, mode):
    if t is None:
        return 25000
    if mode == "arrival":
        known = [q for q in quotes if q[1] <= t]
        return max(known, key=lambda q: q[0])[2] if known else 25000
    known = [q for q in quotes if q[1] <= t]
    return max(known, key=lambda q: (q[1], q[0]))[2] if known else 25000


def test_as_of_lookup_matches_brute_force(spark):
    rnd = random.Random(7)
    quotes = []
    for seq in range(60):
        # Arrival times mostly increase but sometimes tie or step back, across day edges.
        t = T0 + timedelta(minutes=rnd.choice([0, 0, 37, 90, 400, 1500]) + 30 * seq)
        quotes.append((seq, t, 24000 + rnd.randint(0, 2000)))
    qdf = spark.createDataFrame(
        [(s, t, "USD", Decimal(r), None) for s, t, r in quotes],
        "seq bigint, ingest_ts timestamp, currency string, rate decimal(18,4), quote_ts timestamp",
    )
    times = [None, T0 - timedelta(days=1), quotes[0][1], quotes[10][1], quotes[-1][1] + timedelta(days=900)]
    times += [T0 + timedelta(minutes=rnd.randint(-100, 60 * 24 * 40)) for _ in range(300)]
    tdf = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, ts timestamp")
    for mode in ("arrival", "event"):
        out = rates.lookup_rate(tdf, "ts", rates.asof_intervals(qdf, mode)).collect()
        assert len(out) == len(times)
        for r in out:
            assert r.exchange_rate == Decimal(_brute_rate(quotes, times[r.id], mode)), (mode, r.id)


def test_convert_keeps_rows_and_defaults(spark):
    txns = spark.createDataFrame([(1, Decimal("2.00"), T0), (2, None, T0)], "seq bigint, amount_usd decimal(18,2), event_ts timestamp")
    empty = spark.createDataFrame([], "seq bigint, ingest_ts timestamp, currency string, rate decimal(18,4), quote_ts timestamp")
    a = rates.convert_at_latest(txns, empty).orderBy("seq").collect()
    b = rates.convert_as_of(txns, empty, on="event_ts").orderBy("seq").collect()
    for rows in (a, b):
        assert [r.exchange_rate for r in rows] == [Decimal("25000.0000")] * 2
        assert rows[0].amount_vnd == Decimal("50000.000000") and rows[1].amount_vnd is None


def test_lookup_plan_is_an_equi_join(spark, sf_small):
    from cardflow.plans.transactions import convert_as_of_event_time

    plan = convert_as_of_event_time(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan and "BatchEvalPython" not in plan

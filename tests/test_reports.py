import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from cardflow.plans import lake_reports, transactions

TABLES = ["txn_messages", "card_history", "lake_txns", "rate_messages", "rate_polls"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_geography_subtotals_add_up(spark, sf_small):
    rows = lake_reports.fraud_by_geography(spark, sf_small).collect()
    total = [r for r in rows if r.level == "all"][0]
    states = [r for r in rows if r.level == "state"]
    assert sum(r.txn_count for r in states) == total.txn_count
    for s in states:
        cities = [r for r in rows if r.level == "city" and r.state == s.state]
        assert sum(r.txn_count for r in cities) == s.txn_count
        assert sum(r.fraud_count for r in cities) == s.fraud_count


def test_fill_counts_law(spark, sf_small):
    readable = transactions.decode_transaction_messages(spark, sf_small).count()
    for r in transactions.field_fill_counts(spark, sf_small).collect():
        if r.field not in ("amount_unparsed", "event_time_invalid"):
            assert r.missing + r.blank + r.filled == readable


def test_partition_counts_sum_to_table(spark, sf_small):
    total = lake_reports.lake_partition_counts(spark, sf_small).agg(F.sum("row_count")).first()[0]
    assert total == spark.read.parquet(f"{sf_small}/lake_txns.parquet").count()


def test_dedupe_is_idempotent_and_keeps_lowest_seq(spark, sf_small):
    from cardflow.operators.curate import dedupe_transactions

    once = transactions.dedupe_transactions(spark, sf_small)
    twice = dedupe_transactions(once)
    assert once.count() == twice.count()
    cur = transactions.curate_transaction_rows(spark, sf_small)
    key = ["user_id", "card_id", "txn_date", "txn_time", "amount_usd", "merchant_name"]
    lowest = cur.groupBy(*[F.col(k) for k in key]).agg(F.min("seq").alias("seq")).select("seq")
    assert once.select("seq").exceptAll(lowest).count() == 0 and lowest.exceptAll(once.select("seq")).count() == 0

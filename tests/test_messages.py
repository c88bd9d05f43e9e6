import datetime as dt
import time

from pyspark.sql import functions as F

from cardflow.functions.json_text import is_one_object
from cardflow.operators import messages
from cardflow.schemas import RECORD_COLUMNS, WIRE_FIELDS
from cardflow.sources.encode import encode_transactions
from cardflow.sources.tables import read_card_history, read_table

# Messages made up for the test: odd but readable ones, and unreadable ones.
GOOD = [
    b'{"User": "7", "Card": "1", "Extra": {"a": 1}}',
    b'{"User": 7, "Card": 2}',
    b'{"User": "\\u00e9", "Merchant City": "\xc3\xa9", "Card": null}',
    b'  {"Is Fraud?": "Yes"}  ',
]
BAD = [(b"", "empty"), (b"\xff\xfe{}", "not_utf8"), (b"{oops", "not_object"), (b'{"User": "1"} junk', "not_object"),
       (b'[{"User": "1"}]', "not_object"), (b'"text"', "not_object"), (b'{"User": "1", "Ca', "not_object")]


def _frame(spark):
    rows = [(i, v) for i, v in enumerate(GOOD + [b for b, _ in BAD])]
    return spark.createDataFrame(rows, "seq bigint, value binary").withColumn("ingest_ts", F.current_timestamp())


def test_decode_fields(spark):
    out = {r.seq: r for r in messages.decode_transactions(_frame(spark)).collect()}
    assert sorted(out) == [0, 1, 2, 3]
    assert (out[0].user_id, out[0].card_id, out[0].year) == ("7", "1", None)
    assert (out[1].user_id, out[1].card_id) == ("7", "2")
    assert out[2].user_id == "é" and out[2].merchant_city == "é" and out[2].card_id is None
    assert out[3].is_fraud_label == "Yes"


def test_quarantine_reasons_and_partition_law(spark):
    df = _frame(spark)
    bad = {r.seq: r.reason for r in messages.quarantine_messages(df).collect()}
    assert [bad[len(GOOD) + i] for i in range(len(BAD))] == [r for _, r in BAD]
    good = {r.seq for r in messages.decode_transactions(df).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == set(range(len(GOOD) + len(BAD)))


def test_partition_law_on_table(spark, sf_small):
    m = read_table(spark, sf_small, "txn_messages")
    n = m.count()
    good = messages.decode_transactions(m).select("seq")
    bad = messages.quarantine_messages(m).select("seq")
    assert good.count() + bad.count() == n
    assert good.intersect(bad).count() == 0


def test_encode_then_decode_round_trip(spark, sf_small):
    hist = read_card_history(spark, sf_small)
    enc = encode_transactions(hist).withColumn("seq", F.monotonically_increasing_id()).withColumn(
        "ingest_ts", F.current_timestamp())
    back = messages.decode_transactions(enc).select(*RECORD_COLUMNS)
    want = hist.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in RECORD_COLUMNS])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    keys = enc.select(F.json_object_keys(F.col("value").cast("string")).alias("k")).first().k
    assert keys == [w for w, _ in WIRE_FIELDS]


def test_csv_reader_matches_columns_by_header_name(spark, sf_small, scratch):
    from cardflow.sources.tables import read_transactions_csv

    hist = read_card_history(spark, sf_small)
    wire = [F.col(name).alias(w) for w, name in reversed(WIRE_FIELDS)]
    # Columns written in reverse order: the reader must match them by name.
    (hist.select(*wire).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/history_csv"))
    back = read_transactions_csv(spark, f"{scratch}/history_csv")
    assert back.columns == RECORD_COLUMNS
    assert back.exceptAll(hist).count() == 0 and hist.exceptAll(back).count() == 0


def test_topic_records_become_numbered_messages(spark):
    from cardflow.sources.streams import number_messages

    ts = dt.datetime(2024, 1, 1)
    # Records as a Kafka topic of two partitions gives them, made up for the test.
    rows = [(None, bytearray(b"{}"), "t", p, o, ts, 0) for p in (0, 1) for o in range(3)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    out = number_messages(records)
    assert out.columns == ["seq", "ingest_ts", "key", "value"]
    assert [r.seq for r in out.orderBy("seq").collect()] == [0, 1, 1024, 1025, 2048, 2049]


def test_the_shape_of_an_object_costs_less_than_three_parses(spark):
    # Made up for the test: objects of one long text.
    text = F.concat(F.lit('{"User": "'), F.repeat(F.col("id").cast("string"), 300), F.lit('"}'))
    rows = spark.range(10_000, 60_000, 1, 4).select(text.alias("text")).persist()
    assert rows.where(is_one_object(F.col("text"))).count() == 50_000

    def seconds(column):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            rows.select(column).write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(is_one_object(F.col("text"))) < 3 * seconds(F.json_array_length(F.concat(F.lit("["), "text", F.lit("]"))))
    rows.unpersist()

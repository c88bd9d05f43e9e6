import csv
import os

from cardflow.schemas import RECORD_COLUMNS, WIRE_FIELDS
from cardflow.streaming.files import load_transaction_files


def test_each_file_by_its_own_header_and_once(spark, scratch):
    """Cells made up for the test."""
    odd = ["a\nb", " 01 ", 'say "hi"', "back\\slash", "x,y", "é\r\nü", "", "7"]
    rows = [{w: odd[(i + k) % len(odd)] for k, (w, _) in enumerate(WIRE_FIELDS)} for i in range(8)] + [{w: "" for w, _ in WIRE_FIELDS}] * 2
    want = [tuple(r[w] or None for w, _ in WIRE_FIELDS) for r in rows]
    os.makedirs(f"{scratch}/landed")

    def land(name, records, header, ends="\n"):
        with open(f"{scratch}/landed/{name}", "w", newline="", encoding="utf-8") as file:
            out = csv.DictWriter(file, header, lineterminator=ends)
            out.writeheader()
            out.writerows(records)

    wire = [w for w, _ in WIRE_FIELDS]
    key = lambda r: tuple(x or "" for x in r)
    load = lambda: sorted((tuple(r) for r in load_transaction_files(spark, f"{scratch}/landed", f"{scratch}/run").collect()), key=key)
    land("a.csv", rows[:4], wire)
    land("b.csv", rows[4:8], wire[::-1], ends="\r\n")
    assert load() == sorted(want[:8], key=key)
    land("c.csv", rows[8:], wire[3:] + wire[:3])
    assert load() == load() == sorted(want, key=key)
    assert load_transaction_files(spark, f"{scratch}/landed", f"{scratch}/run").columns == RECORD_COLUMNS

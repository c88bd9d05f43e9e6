"""Near copies, repeated passages and fingerprints against brute force."""

import hashlib
import random
from itertools import combinations

from cardflow.llm import simhash as by_simhash
from cardflow.llm.components import components
from cardflow.llm.repeated_spans import drop_repeated_spans
from cardflow.llm.simhash import drop_near_copies, near_copies, simhash
from cardflow.llm.spot_signatures import fingerprint_edits


def lowest_reachable(nodes, edges):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = lowest_reachable({n for e in edges for n in e}, edges)
    assert found == {n: expected[n] for e in edges if e[0] != e[1] for n in e}


def test_near_copies_match_all_pairs(make_docs, odd_texts):
    long_text = odd_texts[7].split()
    edited = [" ".join([*long_text[:k], "changed", *long_text[k + 1 :]]) for k in range(0, 3000, 50)]
    texts = [*odd_texts, *edited]
    prints = [simhash(t, 3) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 2]
    expected = lowest_reachable(range(len(texts)), links)
    docs = make_docs(texts)
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == expected
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == set(expected.values())
    assert len(set(expected.values())) < len(odd_texts)


def test_one_row_of_each_group_stays(spark, odd_texts):
    one, two = odd_texts[10:12]
    rows = [(1, one), (1, one), (2, one), (None, one), (3, two), (3, "Another text under the same id."), (None, two), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.text) for r in drop_near_copies(docs).collect()), key=str)
    assert [r for r in found if r[1]] == sorted([(1, one), (3, two), (3, rows[5][1])], key=str) and len(found) == 4
    groups = {(r.doc_id, r.component_id) for r in near_copies(docs).collect()}
    assert groups == {(1, 1), (2, 1), (None, 1), (3, 3), (None, 3), (None, None)}


def test_repeated_passages_under_repeated_ids(spark):
    # Texts made up for the test.
    own = [" ".join(f"w{i}x{j}" for j in range(60)) + "." for i in range(3)]
    passage = " ".join(f"p{j}" for j in range(60)) + "."
    rows = [(1, passage), (7, f"{own[0]} {passage}"), (7, f"{own[1]} {own[2]}"), (None, own[2]), (None, None)]
    found = drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, (r.text or "").strip()) for r in found} == {(1, passage), (7, own[0]), (7, rows[2][1]), (None, "")}


def test_repeated_passage_stays_once(make_docs):
    own = [" ".join(f"w{i}x{j}" for j in range(30)) + "." for i in range(6)]
    passage = " ".join(" ".join(f"p{i}q{j}" for j in range(11)) + "." for i in range(5))
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}\n{own[3]}", f"{own[4]} {own[5]}"]
    found = [r.text for r in drop_repeated_spans(make_docs(texts)).orderBy("doc_id").collect()]
    assert found == [texts[0], f"{own[2]}\n{own[3]}", texts[2]]


def test_repeated_passage_without_sentences_stays_once(make_docs):
    # Words and Chinese characters made up for the test.
    rng = random.Random(5)
    own = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(3)]
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(60))
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(200))
    same = "word " * 60
    texts = [f"{own[0]} {passage}", f"{own[1]} {passage} {own[2]}", passage, passage, chinese, chinese, same, same]
    found = [r.text for r in drop_repeated_spans(make_docs(texts)).orderBy("doc_id").collect()]
    assert found[0] == texts[0] and found[4] == chinese and found[3] == found[5] == found[7] == ""
    assert own[1] in found[1] and own[2] in found[1]
    assert len(set(found[1].split()) & set(passage.split())) < 26


def test_fingerprints_of_edited_texts(make_docs, odd_texts):
    texts = [t or "" for t in odd_texts]
    docs = make_docs(odd_texts, first=250)  # over a border between cells of ids
    found = fingerprint_edits(docs).orderBy("doc_id").collect()
    for row, text, after in zip(found, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.n_chars == len(text) and 0 <= row.near_next <= 1
        assert edited != text or row.near_edited == 1
    assert found[4].fingerprint == found[5].fingerprint and found[4].near_next == 1
    assert found[7].near_edited > 0.2 > found[9].near_next


def test_fingerprints_cover_texts_without_common_words(make_docs):
    words = [f"w{i}x" for i in range(60)]
    changed = [" ".join([*words[:k], "new", *words[k + 1 :]]) for k in range(60)]
    texts = [" ".join(words), *changed, "See the, river bank", "see the river: bank!"]
    found = [r.fingerprint for r in fingerprint_edits(make_docs(texts)).orderBy("doc_id").collect()]
    assert len(set(found[:61])) == 61 and found[61] == found[62]
    assert all(len(set(found[0].split()) - set(f.split())) <= 3 for f in found[1:61])


def test_small_likeness_is_kept(spark, make_docs):
    """Two texts made up for the test that share one signature among many."""
    from cardflow.llm.spot_signatures import fingerprint_edits

    text = lambda word: "the shared beginning. " + " ".join(f"the {word}{i} {word}{i}x" for i in range(60))
    rows = fingerprint_edits(make_docs([text("a"), text("b")])).collect()
    assert all(0 < r.near_next < 0.05 for r in rows)


def test_fingerprints_are_compared_by_all_tasks(spark, monkeypatch):
    tasks, sharing = [], by_simhash._sharing

    def watched(rows, cells):
        tasks.append(rows.rdd.getNumPartitions())
        return sharing(rows, cells)

    monkeypatch.setattr(by_simhash, "_sharing", watched)
    docs = spark.createDataFrame([(n, f"text number {n}") for n in range(40)], "doc_id long, text string")
    assert near_copies(docs).count() == 40
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]

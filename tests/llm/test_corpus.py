"""Mixing, shards, packing, language model, quality and personal data."""

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cardflow.llm.classifier import FEATURES, fit_additive, score_quality, train_quality
from cardflow.llm.language_model import CONTEXTS, LOWEST, PER_DECADE, PLACES, learn_weights, score_texts
from cardflow.llm.mixing import mix_sources, repetition_rates, source_targets
from cardflow.llm.packing import best_fit, pack_sequences
from cardflow.llm.personal_data import KINDS, candidates, find_personal_data, fixed_formats, mask_personal_data, mentions
from cardflow.llm.quality_rules import divergence, judge_quality, repeated_window_words
from cardflow.llm.sharding import interleave_shards


def refilled(sizes, weights, share, most):
    """Targets by sharing what full sources leave, again and again."""
    target, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in target]
        part = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if part[s] > most * sizes[s]]
        if not full:
            return target | part
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]


def test_targets_match_resharing(spark):
    sizes = {"a": 10, "b": 900, "c": 50, "d": 2, "é": 400, None: 30}
    weights = dict(zip(sizes, (3, 1, 2, 3, 1, 2)))
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2)
    for row in found.collect():
        assert math.isclose(row.target, refilled(sizes, weights, 1.5, 2)[row.source], rel_tol=1e-9)


def test_mix_is_near_its_targets_and_repeats(make_docs):
    docs = make_docs(["some words here " * (1 + i % 5) for i in range(6000)], sources=("a", "a", "a", "b", "c", None))
    rows = repetition_rates(docs).select("doc_id", "source", F.col("mix_.*")).toPandas()
    taken = (rows["size"] * rows["copies"]).groupby(rows["source"].fillna("")).sum()
    assert (abs(taken / rows.groupby(rows["source"].fillna(""))["target"].first() - 1) < 0.1).all() and rows["copies"].max() <= 2
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == {d: n for d, n in zip(rows["doc_id"], rows["copies"]) if n}


def test_shards_have_equal_mixtures(make_docs):
    docs = make_docs([f"t{i}" for i in range(1003)], sources=("a", "a", "a", "b", None))
    rows = interleave_shards(docs).toPandas()
    counts = rows.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert len(counts) == 8 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["max"] == counts["count"] - 1).all() and (counts["nunique"] == counts["count"]).all()
    by_source = rows.groupby([rows["source"].fillna(""), "shard"]).size().unstack()
    assert (by_source.max(axis=1) - by_source.min(axis=1) <= 2).all()


def test_packed_pieces_give_the_texts(make_docs, odd_texts):
    rows = pack_sequences(make_docs(odd_texts), lengths=(64, 128, 256)).toPandas()
    texts = rows.sort_values("part").groupby("doc_id")["text"].sum()
    assert [texts[i] for i in range(len(odd_texts))] == [t or "" for t in odd_texts]
    for _, group in rows.groupby("sequence_id"):
        group = group.sort_values("offset")
        assert (group["offset"] == group["n_tokens"].cumsum() - group["n_tokens"]).all()
        used, length = group["n_tokens"].sum(), group["sequence_length"].iloc[0]
        assert length == min(n for n in (64, 128, 256) if n >= used)


def test_best_fit_uses_the_fullest_bin_with_room():
    bins, lengths = best_fit([60, 50, 40, 30, 10], [100])
    assert lengths == [100, 100] and bins[0] == bins[2] and bins[1] == bins[3] == bins[4]


def test_language_model_against_plain_counts(make_docs, odd_texts):
    texts = [*odd_texts, "One more text."] * 3  # copies of the held-out texts are learned
    rows = score_texts(make_docs(texts), F.col("doc_id") % 7 != 2, block_bytes=60_000).toPandas()
    tokens = [[w.lower() for w in (t or "").encode().split()] + [b"\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    total, known = sum(counts.values()), len(counts)
    for r in rows.itertuples():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in own), rel_tol=1e-9)
    held = rows[~rows["train"]]
    assert held["score"].sum() > held["base_score"].sum()

    pairs = Counter((t[k - 1], t[k]) for i, t in enumerate(tokens) if i % 7 != 2 for k in range(len(t)))
    size = total + known + 1

    def odds(before, word, gone):
        """Context bucket and ratio of the bigram estimate to the unigram one, without ``gone`` of the token's own counts."""
        context = counts[before] - gone
        ratio = (pairs[before, word] - gone) / max(context, 1) * (size - gone) / (counts[word] - gone + 1)
        return context.bit_length(), ratio

    place = lambda ratio: min(max(round((math.log10(ratio) - LOWEST) * PER_DECADE), 1), PLACES - 1) if ratio > 0 else 0
    deleted = (odds(t[k - 1], t[k], 1) for i, t in enumerate(tokens) if i % 7 != 2 for k in range(len(t)))
    cells = Counter(bucket * PLACES + place(ratio) for bucket, ratio in deleted)
    weights = learn_weights(np.array(list(cells)), np.array(list(cells.values()), float))
    assert len(weights) == CONTEXTS and weights[3] > 0
    for r in rows.itertuples():
        own = tokens[r.doc_id]
        mixed = ((weights[b], q) for b, q in (odds(own[k - 1], own[k], 0) for k in range(len(own))))
        assert math.isclose(r.score, r.base_score + sum(math.log10(w * q + 1 - w) for w, q in mixed), rel_tol=1e-6)


def test_classifier_learns_an_interaction():
    rng = np.random.default_rng(2)
    values = rng.random((4000, 4))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = fit_additive(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_classifier_on_held_out_texts(spark, make_docs, odd_texts):
    good = odd_texts[9:]
    docs = make_docs([t if i % 2 else t.replace(" ", "### ") for i, t in enumerate(good * 6)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(3, None)], "doc_id long, quality int")
    rows = score_quality(docs, train_quality(docs, labels)).where("doc_id >= 120").toPandas()
    assert (rows["predicted"] == rows["doc_id"] % 2).mean() > 0.95 and len(FEATURES) == 15


def test_repeated_windows_match_brute_force():
    for words in (list("abcdeabcde"), list("aaaaaaaa"), list("abcdefgh"), list("abcdexabcdeyabcde"), list("abcd")):
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        assert repeated_window_words(words) == len(covered)


def test_rules_drop_what_diverges(make_docs, odd_texts):
    plain = [t for t in odd_texts[9:] if len(t.split()) >= 50]
    rows = judge_quality(make_docs([*plain, "A# B$ C% 1* 2& " + " ".join(f"{i}#$%" for i in range(90))])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * len(plain) + [False]


def test_rules_drop_short_texts_without_common_words(make_docs):
    # Word lists made up for the test; a third of a plain text's words are common ones.
    plain = [" ".join(w for k in range(n) for w in ("the" if k % 2 else "of", f"a{k}b", f"c{i}d")) for i, n in enumerate(range(20, 60))]
    junk = [" ".join(f"e{k}f" for k in range(n)) for n in (120, 200, 399)]
    rows = judge_quality(make_docs([*plain, *junk])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * len(plain) + [False] * len(junk)


def test_divergence_of_histograms(spark):
    rows = [([1.0, 1.0], [1.0, 1.0]), ([3.0, 0.0], [0.0, 5.0]), ([1.0, 0.0], [1.0, 1.0]), ([1.0, 0.0], None)]
    found = spark.createDataFrame(rows, "p array<double>, q array<double>").select(divergence(F.col("p"), F.col("q"))).collect()
    half = math.sqrt((math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2)
    assert found[3][0] is None and np.allclose([r[0] for r in found[:3]], [0, 1, half])


def test_fixed_formats():
    # Addresses and numbers made up for the test.
    text = "é a.b@mail.example.org, x@y z@w.no. 10.0.0.255; 1.2.3.256; 4111 1111-1111 1111; 4111111111111112; +1 (555) 010-9999; +12 3"
    assert [(KINDS[k], text[a:b]) for a, k, b in fixed_formats(text)] == [
        ("email", "a.b@mail.example.org"), ("email", "z@w.no"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]


def test_fixed_formats_match_plain_patterns():
    """Random texts of the characters that matter, against patterns without any care for speed."""
    rng, digits = random.Random(9), lambda t: [int(c) for c in t if c in "0123456789"]

    def luhn(d):
        return sum(n if k % 2 == 0 else sum(divmod(2 * n, 10)) for k, n in enumerate(reversed(d))) % 10 == 0

    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    found = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(["01.", "a@.-1", "0123456789 -", "+123 ().-", "a1@.+ é"]), k=rng.randrange(40)))
        spans = sorted((m.start(), k, m.end()) for k, (p, right) in enumerate(plain) for m in re.finditer(p, text) if right(m[0]))
        assert fixed_formats(text) == spans
        found.update(k for _, k, _ in spans)
    assert min(found[k] for k in range(4)) > 50


def test_patterns_hold_whole_words():
    # Texts and numbers made up for the test.
    long_word = "x" * 500
    text = f"see {long_word} 12345 or 67890,13579"
    assert [(m[0], text[m[3] : m[4]]) for m in mentions(text, [])] == [(f"see {long_word}", "12345"), ("\0 or", "67890"), ("\0 ,", "13579")]


def test_spelled_out_dots_take_linear_time():
    started = time.process_time()
    assert mentions("a [dot] " * 100_000 + "@", []) == []
    assert time.process_time() - started < 10


def test_context_reveals_unseen_identifiers(make_docs):
    # Phone numbers made up for the test; those without a plus sign have no fixed format.
    known = [f"Please call me: +1 555 01{i:02d} 99{i:02d} or write." for i in range(20)]
    docs = make_docs([*known, "Now call me: 0555-0199-77 today", "Room 0555-0199-78 is free", None])
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    assert [(s.start, KINDS[s.kind], s.end) for s in rows[20].spans] == [(13, "phone", 25)] and rows[20].base == []
    assert rows[21].spans == [] and rows[0].spans == rows[0].base != []
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[20] == "Now call me: <phone> today" and masked[0] == "Please call me: <phone> or write." and masked[22] is None


def test_context_reveals_whole_identifiers(make_docs):
    # Addresses and phone numbers made up for the test.
    known = [f"Please call me: +1 555 01{i:02d} 99{i:02d} or write to: p{i}@example.org today" for i in range(20)]
    numbers = ["0555 0199 77", "(555) 010-9999", "0555.0199.77", "555 (0199) 77", "0555 / 0199-77"]
    addresses = ["jane(at)example.org", "jane.doe [at] example [dot] org", "jane@localhost"]
    texts = [*(f"Now call me: {n}. Thanks" for n in numbers), *(f"Or write to: {a}, please" for a in addresses)]
    found = [r.text for r in mask_personal_data(make_docs([*known, *texts])).orderBy("doc_id").collect()]
    assert found[20:] == ["Now call me: <phone>. Thanks"] * len(numbers) + ["Or write to: <email>, please"] * len(addresses)


def test_candidates_lie_between_known_spans():
    # Addresses and numbers made up for the test.
    text = "10.0.0.1 0555 0199 and x1234@mail.example.org or 12 34. 5678 (0199) ab"
    assert [text[a:b] for a, b in candidates(text, fixed_formats(text))] == ["0555 0199", "12 34", "5678 (0199)"]

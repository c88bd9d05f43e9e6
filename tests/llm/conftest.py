import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix string, shard int, removed_chars int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; the extra columns have names that operators use too."""

    def make(texts, sources=("a", "b", None), first=0):
        rows = [(first + i, t, "en", sources[i % len(sources)], len(t or ""), "m", 7, 9) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, very long and plain texts, made up for the tests."""
    rng = random.Random(3)
    words = ["the", "of", "and", *("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300))]
    plain = [" ".join(rng.choices(words, k=rng.randint(8, 120))).capitalize() + "." for _ in range(40)]
    return [None, "", " \n\t", "One.", plain[0], plain[0], "x" * 50_000, " ".join(rng.choices(words, k=30_000)), "Ünï cödé 😀 text", *plain]

"""Removing passages that documents share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardflow.llm.common import free_name, written

SENTENCE_END = re.compile(r"[.!?\n。！？](?:[ \t-\r]+|(?<=[\n。！？]))")
# An odd factor, and its inverse modulo 2**64, for hashes of runs of words.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
# Scripts without spaces between words (Thai to Khmer, Chinese, Japanese): every character counts as a word.
UNSPACED = r"฀-໿က-႟ក-៿⺀-鿿豈-﫿＀-￯\U00020000-\U0003ffff"
UNSPACED_WORD = re.compile(rf"[{UNSPACED}]|[^ \t-\r{UNSPACED}]+")


def _words(text: str) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and where they start (code points)."""
    if not text.isascii() and re.search(f"[{UNSPACED}]", text):
        found = [(m[0].encode("utf-8", "surrogatepass"), m.start()) for m in UNSPACED_WORD.finditer(text)]
        return [w for w, _ in found], np.array([a for _, a in found], np.int64)
    points = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    blank = np.concatenate([[True], (points == 32) | ((points >= 9) & (points <= 13))])
    return text.encode("utf-8", "surrogatepass").split(), np.flatnonzero(blank[:-1] & ~blank[1:])


def cuts(hashes: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """Where a text is cut into pieces of ``most`` words at most, as numbers of words before the cut.

    ``hashes`` are those of the words, ``ends`` the ends of sentences. Of any
    ``most`` words in a row, one has a cut behind it: the last that ends a
    sentence, or else the last with the lowest hash. So the words of a passage
    alone decide where it is cut, whatever stands around it.
    """
    n = len(hashes)
    lowest = (hashes >> np.uint64(32)).astype(np.int64) + 1
    lowest[ends[ends > 0] - 1] = 0
    lowest = (lowest << 30) - np.arange(n)
    width = 1
    while width < most and width < n:
        step = min(width, most - width, n - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    return np.unique(np.concatenate([[0, n], ends, (-lowest & ((1 << 30) - 1)) + 1]))


def passage_spans(text: str | None, words: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (code points) of the runs of consecutive pieces.

    Pieces are sentences, and parts of those over ``piece`` words. A run has at
    least ``words`` words. From each piece the shortest run forwards counts, and
    the shortest one backwards; so every piece of a shared passage lies in a
    run that ends within it. White space doesn't matter for the hash.
    """
    split, starts = _words(text or "")
    if len(split) < words:
        return (np.zeros(0, np.int64),) * 3
    hashes = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    ends = np.searchsorted(starts, np.array([m.end() for m in SENTENCE_END.finditer(text)], np.int64))
    total = cuts(hashes, ends, piece)
    # Forwards: the first end that gives enough words, from each start; backwards likewise.
    last = np.searchsorted(total, total + words)
    first = np.searchsorted(total, total - words, "right") - 1
    i, j = np.flatnonzero(last < len(total)), np.flatnonzero(first >= 0)
    j = j[last[first[j]] != j]
    i, j = np.concatenate([i, first[j]]), np.concatenate([last[i], j])
    # A run's hash is the sum of its words' hashes times FACTOR to the power of their place in it.
    powers = lambda factor: np.cumprod(np.r_[np.uint64(1), np.full(len(split), factor, np.uint64)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(FACTOR)[:-1])])[total]
    at = np.concatenate([[0], starts[total[1:-1]], [len(text)]])
    return ((sums[j] - sums[i]) * powers(INVERSE)[total[i]]).view(np.int64), at[i], at[j]


def without(text: str | None, spans: list | None) -> str | None:
    """The text without the code points inside any of the spans."""
    if text is None or spans is None or not len(spans):
        return text
    kept, at = [], 0
    for span in sorted((s["start"], s["end"]) for s in spans):
        kept.append(text[at : max(at, span[0])])
        at = max(at, span[1])
    return "".join([*kept, text[at:]])


def drop_repeated_spans(docs: DataFrame, words: int = 25, piece: int = 13) -> DataFrame:
    """Remove every passage that occurred before.

    Texts are cut into sentences, and those into pieces of ``piece`` words at
    most, at places that the words decide. Runs of consecutive pieces are
    hashed and joined over the whole corpus. The first occurrence of a run, by
    doc_id and position, stays; pieces inside any later occurrence go, also
    within one document. A passage of fewer than ``words`` words is no run; one
    of ``words + 2 * piece`` words always holds a run, with or without
    punctuation. At its ends, parts of pieces can stay.

    Returns every row and column with the shorter ``text``, and a last column
    ``removed_chars`` (underscores added if the name is taken). Null and empty
    texts stay as they are. Rows that repeat both doc_id and text count as one
    document. Different texts under one doc_id are ordered by a hash of the
    text; those without a doc_id come last.
    """

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [passage_spans(t, words, piece) for t in batch["text"]]
            span, start, end = (np.concatenate(part) for part in zip(*found)) if found else passage_spans(None, words, piece)
            of = batch[["doc_id", "text_key"]].loc[batch.index.repeat([len(f[0]) for f in found])]
            yield of.assign(span=span, start=start, end=end)

    text_key = F.hash("text")
    runs = docs.select("doc_id", text_key.alias("text_key"), "text").mapInPandas(
        spans, f"span long, doc_id {dict(docs.dtypes)['doc_id']}, text_key int, start int, end int"
    )
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "start")
    repeated = written(
        runs.groupBy(F.col("span").alias("of")).agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("of", "first"),
        "repeated-spans",
    )
    later = (
        runs.join(repeated, F.col("span") == F.col("of")).where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    )

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([without(t, s) for t, s in zip(texts, gone)], dtype=object)

    removed = free_name(docs, "removed_chars")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (text_key == F.col("_key"))
    joined = docs.join(written(later, "later-spans"), same, "left")
    return joined.withColumn("_short", shorten("text", "_spans")).select(
        *[F.col("_short").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.length("text") - F.length("_short"), F.lit(0)).alias(removed),
    )

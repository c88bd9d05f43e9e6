"""Rule-based quality filter on how far a text diverges from its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import COMMON_WORDS, words_of, written

# Lower-case, upper-case, digit, white space, sentence marks, other ASCII, other bytes.
CLASSES = 7


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, 5, np.uint8)
    for k, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:'\"-?()")):
        kinds[list(members)] = k
    kinds[128:] = 6
    return kinds


def repeated_window_words(words: Sequence[bytes], width: int = 5) -> int:
    """Words inside a window of ``width`` words that the text holds at least twice."""
    if len(words) <= width:
        return 0
    windows = lambda: zip(*(words[i:] for i in range(width)))
    counts = Counter(windows())
    if len(counts) == len(words) - width + 1:
        return 0
    covered = end = 0
    for i, window in enumerate(windows()):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def _measures(texts: pd.Series, common: dict[bytes, int]) -> dict[str, list]:
    kinds, out = _byte_classes(), {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars", "words")}
    for text in texts:
        words = words_of(text)
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) if text else np.zeros(0, np.uint8)
        per_byte = np.bincount(raw, minlength=256)
        lines = [line for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n") if line.split()]
        seen = np.zeros(len(common) + 1)
        for word, n in Counter(w.lower() for w in words).items():
            seen[common.get(word, -1)] += n
        out["n_words"].append(len(words))
        # Every code point has one byte that doesn't continue another.
        out["word_chars"].append(int(sum(map(len, words)) - per_byte[128:192].sum()))
        out["n_symbols"].append(int(per_byte[list(b"#*$%&|<>")].sum()))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_window_words(words))
        out["chars"].append(np.bincount(kinds, weights=per_byte, minlength=CLASSES))
        out["words"].append(seen)
    return out


def text_measures(docs: DataFrame, common_words: Sequence[str] = COMMON_WORDS) -> DataFrame:
    """Counts and histograms of every document: ``doc_id, lang, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, chars, words``."""
    common = {w.encode(): i for i, w in enumerate(dict.fromkeys(common_words))}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "lang"]].assign(**_measures(batch["text"], common))

    kinds = dict(docs.dtypes)
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select("doc_id", "lang", "text").mapInPandas(
        measure, f"doc_id {kinds['doc_id']}, lang string, {counts}, chars array<double>, words array<double>"
    )


def divergence(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length, 0 to 1; null without a reference."""

    @F.pandas_udf("double")
    def distance(own: pd.Series, reference: pd.Series) -> pd.Series:
        known = reference.notna()
        out = pd.Series(np.nan, index=own.index)
        if known.any():
            p, q = (np.stack(s[known]) for s in (own, reference))
            p, q = (h / np.maximum(h.sum(axis=1, keepdims=True), 1e-300) for h in (p, q))
            middle = np.maximum((p + q) / 2, 1e-300)
            terms = sum(h * np.log2(np.where(h > 0, h / middle, 1)) for h in (p, q))
            out[known] = np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0))
        return out

    return distance(own, reference)


def judge_quality(
    docs: DataFrame, most_chars: float = 0.3, most_words: float = 0.18, chars_from: int = 50, chance: float = 1.2
) -> DataFrame:
    """Keep or drop each document by its divergence from its language.

    A language's reference is the sum of the histograms of all its documents
    that pass the base rule: character classes, and common words against all
    others. A document is dropped if the Jensen-Shannon distance of either
    histogram exceeds its limit. Short texts stray by chance: the class
    histogram counts from ``chars_from`` words on, and the limit of the word
    histogram is ``most_words`` plus ``chance`` over the square root of the
    number of words, as a sample's distance shrinks. Both numbers have the
    fewest errors on labelled documents.

    The base rule drops texts of fewer than ten words, and those with over a
    fifth of the words inside repeated five-word windows. Null
    text has no words; documents with no language share a reference. Returns
    a row for each document with the measures, ``base_failed``, ``kept`` and
    ``char_distance, word_distance`` (null where there's no reference).
    """
    measured = written(
        text_measures(docs).withColumn(
            "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
        ),
        "text-measures",
    )
    sums = lambda name, size: F.array(*[F.sum(F.col(name)[i]) for i in range(size)])
    n_common = len(dict.fromkeys(COMMON_WORDS)) + 1
    references = measured.where("not base_failed").groupBy(F.col("lang").alias("of")).agg(
        sums("chars", CLASSES).alias("lang_chars"), sums("words", n_common).alias("lang_words")
    )
    joined = measured.join(references, F.col("lang").eqNullSafe(F.col("of")), "left")
    strays = ((F.col("n_words") >= chars_from) & (F.col("char_distance") > most_chars)) | (
        F.col("word_distance") > most_words + chance / F.sqrt("n_words")
    )
    return (
        joined.withColumn("char_distance", divergence(F.col("chars"), F.col("lang_chars")))
        .withColumn("word_distance", divergence(F.col("words"), F.col("lang_words")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strays, F.lit(False)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "kept", "char_distance", "word_distance")
    )

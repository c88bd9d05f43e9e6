"""Quality classifier: an additive model with pairwise interactions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import words_of

FEATURES = (
    "words", "word_length", "lower", "upper", "digits", "marks", "symbols", "other_bytes", "distinct_words",
    "top_word", "same_as_before", "capitalised", "short_words", "repeated_lines", "words_per_line",
)
LOWER, UPPER, DIGITS = slice(97, 123), slice(65, 91), slice(48, 58)


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES``; all 0 for a text without words."""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    raw, n = text.encode("utf-8", "surrogatepass"), len(words)
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    inked = max(int(bytes_[33:].sum()), 1)
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)), inked / n, bytes_[LOWER].sum() / inked, bytes_[UPPER].sum() / inked,
        bytes_[DIGITS].sum() / inked, bytes_[list(b".,;:!?")].sum() / inked, bytes_[list(b"#*$%&|<>{}=/\\")].sum() / inked,
        bytes_[128:].sum() / inked, len(counts) / n, counts.most_common(1)[0][1] / n, sum(map(eq, words, words[1:])) / n,
        sum(map(bytes.istitle, words)) / n, sum(len(w) < 4 for w in words) / n, 1 - len(set(lines)) / len(lines), n / len(lines),
    ]


def _steps(gradient: np.ndarray, hessian: np.ndarray, leaves: int) -> np.ndarray:
    """Newton step for each bin by a shallow tree that splits the bins in order."""
    g, h = np.concatenate(([0.0], np.cumsum(gradient))), np.concatenate(([0.0], np.cumsum(hessian)))
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        options = [
            (worth(a, at := np.arange(a + 1, b)) + worth(at, b) - worth(a, b), at) for a, b in zip(cuts, cuts[1:]) if b - a > 1
        ]
        if not options or max(gain.max() for gain, _ in options) <= 1e-9:
            break
        gain, at = max(options, key=lambda o: o[0].max())
        cuts = sorted([*cuts, int(at[gain.argmax()])])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + 1.0)) for a, b in zip(cuts, cuts[1:])])


@dataclass
class AdditiveModel:
    """A lookup table for each feature and for some pairs of features.

    The score of a row is the logistic function of the sum of its entries.
    """

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        found = self.bins(values)
        total = np.full(len(values), self.base)
        for k, table in enumerate(self.single):
            total += table[found[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[found[:, i], found[:, j]]
        return 1 / (1 + np.exp(-total))


def fit_additive(
    values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15, pairs: int = 6
) -> AdditiveModel:
    """Learn the tables by boosting shallow trees on one feature after another.

    Each round visits every feature once with a small step, so correlated
    features share the credit. Then the pairs that explain most of what is
    left are boosted in the same way, on tables of both features' bins. With
    no rows all scores are 0.5, and with one class they lean towards it.
    """
    n, width = values.shape
    edges = [np.unique(np.quantile(values[:, k], np.arange(1, bins) / bins)) if n else np.zeros(0) for k in range(width)]
    rate_of_ones = (labels.sum() + 1) / (n + 2)
    model = AdditiveModel(edges, float(np.log(rate_of_ones / (1 - rate_of_ones))), [np.zeros(len(e) + 1) for e in edges])
    if n == 0 or labels.min() == labels.max():
        return model
    at, total = model.bins(values), np.full(n, model.base)

    def slopes(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            step = rate * _steps(*slopes(at[:, k], len(table)), leaves=3)
            table += step
            total += step[at[:, k]]

    place = {(i, j): at[:, i] * len(model.single[j]) + at[:, j] for i, j in combinations(range(width), 2)}
    shape = lambda i, j: (len(model.single[i]), len(model.single[j]))

    def quarters(i: int, j: int) -> tuple[float, np.ndarray]:
        """The best cut of both features at once: what it gains, and its steps."""
        g, h = (np.pad(x.reshape(shape(i, j)).cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in slopes(place[i, j], int(np.prod(shape(i, j)))))
        parts = [np.stack([x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]]) for x in (g, h)]
        if not parts[0].size:
            return 0.0, np.zeros(shape(i, j))
        gain = (parts[0] ** 2 / (parts[1] + 1)).sum(axis=0)
        a, b = np.unravel_index(gain.argmax(), gain.shape)
        leaf = parts[0][:, a, b] / (parts[1][:, a, b] + 1)
        low, left = np.arange(shape(i, j)[0])[:, None] <= a, np.arange(shape(i, j)[1])[None, :] <= b
        return float(gain.max()), np.where(low, np.where(left, leaf[0], leaf[1]), np.where(left, leaf[2], leaf[3]))

    for pair in sorted(place, key=lambda p: -quarters(*p)[0])[:pairs]:
        model.pairs[pair] = np.zeros(shape(*pair))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * quarters(*pair)[1]
            table += step
            total += step.ravel()[place[pair]]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000, seed: int = 5) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are left out).
    The sample is the labels with the lowest seeded hash, so it is the same on
    each run; its size bounds what the driver holds. Only the text is used.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.max("quality").alias("_quality"))
        .orderBy(F.xxhash64(F.lit(seed), "_doc"), "_doc").limit(rows)
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["_quality"].astype(float), "features": [text_features(t) for t in batch["text"]]})

    # The sample has a fixed size of 16 bytes a row.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc")).select("_quality", "text")
    found = sample.mapInPandas(read, "label double, features array<double>").toPandas()
    found = found.sort_values("features", key=lambda c: c.map(tuple)) if len(found) else found
    values = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(values, found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, least: float = 0.3) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher is better) and ``predicted`` (1 from ``least`` on) of every document.

    Null and empty texts score as texts whose features are all 0.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([text_features(t) for t in batch["text"]], float).reshape(-1, len(FEATURES))
            score = model.score(values)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score, "predicted": (score >= least).astype(np.int32)})

    return docs.select("doc_id", "text").mapInPandas(read, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")


def keep_quality(docs: DataFrame, model: AdditiveModel, least: float = 0.3) -> DataFrame:
    """The documents, all columns, that score at least ``least``."""

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        values = np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(values) >= least)

    return docs.where(good("text"))

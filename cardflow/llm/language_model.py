"""Scoring texts with an interpolated bigram model of the whole corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardflow.llm.common import words_of, written

# Bytes of text that a task looks up at a time. Requests go from each block to
# each bucket of n-grams, so give larger blocks to a larger corpus.
BLOCK_BYTES = 16 << 20
# Tokens whose counts a task looks up at a time; bounds the memory beside the block.
CHUNK = 1 << 18
# The hash of the end mark, which is also the context of a text's first word.
END = xxh3_64_intdigest(b"\n")
# The weights are learned from a histogram of likelihood ratios on a logarithmic
# scale: PER_DECADE steps for each power of ten, from 10**LOWEST on. Place 0 is a ratio of 0.
PER_DECADE, LOWEST, PLACES, CONTEXTS = 50, -5, 1000, 32


class Block:
    """The n-grams of some texts: tokens, their predecessors, and distinct hashes."""

    def __init__(self, texts: pd.Series):
        hashed = [self._hashes(t) for t in texts]
        self.lengths = np.fromiter(map(len, hashed), np.int64, len(hashed))
        tokens = np.concatenate(hashed)
        del hashed
        pairs = np.roll(tokens, 1)
        pairs *= np.uint64(0x9E3779B97F4A7C15)
        pairs ^= tokens
        pairs ^= pairs >> np.uint64(29)
        pairs *= np.uint64(0xBF58476D1CE4E5B9)
        self.words, self.word_at = self._distinct(tokens)
        self.pairs, self.pair_at = self._distinct(pairs)

    @staticmethod
    def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct hashes, and the place of each hash among them."""
        keys, at = np.unique(hashes), np.empty(len(hashes), np.int32)
        for i in range(0, len(hashes), CHUNK):
            at[i : i + CHUNK] = np.searchsorted(keys, hashes[i : i + CHUNK])
        return keys, at

    @staticmethod
    def _hashes(text: str | None) -> np.ndarray:
        words = words_of(text)
        out = np.full(len(words) + 1, END, np.uint64)
        out[:-1] = np.fromiter(map(xxh3_64_intdigest, map(bytes.lower, words)), np.uint64, len(words))
        return out

    def slices(self, keys: np.ndarray, buckets: int) -> list[slice]:
        """Where the keys of each bucket lie; a bucket is a range of hashes."""
        bounds = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
        cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
        return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _packed(keys: np.ndarray) -> bytes:
    """Sorted hashes as the gaps between them, first all lowest bytes, then the next; the highest compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(gaps.ravel(), dtype=np.uint64)


def _requests(docs: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """For each bucket, a block's distinct n-grams with their counts in training texts."""
    block = Block(docs["text"])
    train = np.repeat(docs["train"].to_numpy(bool), block.lengths)
    counts = [np.bincount(at[train], minlength=len(keys)).astype(np.int32) for keys, at in ((block.words, block.word_at), (block.pairs, block.pair_at))]
    cuts = [block.slices(keys, buckets) for keys in (block.words, block.pairs)]
    return pd.DataFrame({
        "block": docs["block"].iloc[0], "bucket": np.arange(buckets),
        "words": [_packed(block.words[c]) for c in cuts[0]], "word_counts": [counts[0][c] for c in cuts[0]],
        "pairs": [_packed(block.pairs[c]) for c in cuts[1]], "pair_counts": [counts[1][c] for c in cuts[1]],
    })


def _answers(asked: pd.DataFrame) -> pd.DataFrame:
    """The counts in the whole corpus of the n-grams that each block asked for."""
    out = asked[["block", "bucket"]].copy()
    for kind in ("word", "pair"):
        wanted = [_unpacked(k) for k in asked[f"{kind}s"]]
        keys, at = np.unique(np.concatenate(wanted), return_inverse=True)
        total = np.bincount(at, np.concatenate(asked[f"{kind}_counts"].tolist()), len(keys)).astype(np.int64)
        out[f"{kind}_counts"] = np.split(total[at], np.cumsum([len(k) for k in wanted])[:-1])
        if kind == "word":
            out["known"], out["total"] = int((total > 0).sum()), int(total.sum())
    return out


def _odds(pair: np.ndarray, context: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's context-frequency bucket, and its bigram estimate as a multiple of the unigram one."""
    seen = np.maximum(context, 1)
    bucket = np.where(context > 0, np.log2(seen).astype(int) + 1, 0).clip(0, CONTEXTS - 1)
    return bucket, pair / seen * (size / (word + 1))


def _cells(bucket: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """The place of each token in the histogram that the weights are learned from."""
    place = np.rint((np.log10(np.where(ratio > 0, ratio, 1)) - LOWEST) * PER_DECADE).clip(1, PLACES - 1)
    return bucket * PLACES + np.where(ratio > 0, place, 0).astype(int)


def _measured(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """For each text, the base score and the odds of its tokens; once for the block, a histogram of the deleted odds.

    A token's odds are its bucket, then its ratio as a 32-bit float. Sorted,
    they pack well; the sum over a text doesn't need their order.
    """
    block, answers = Block(docs["text"]), answers.sort_values("bucket")
    words, pairs = (np.concatenate(answers[c].tolist()) for c in ("word_counts", "pair_counts"))
    total, n_docs = int(answers["total"].sum()), len(docs)
    size = total + int(answers["known"].sum()) + 1
    before, doc = np.roll(block.word_at, 1), np.repeat(np.arange(n_docs), block.lengths)
    train, known, base = docs["train"].to_numpy(bool), np.zeros(n_docs), np.zeros(n_docs)
    odds, held = np.empty(len(doc), np.uint64), np.zeros(CONTEXTS * PLACES, np.int64)
    for i in range(0, len(doc), CHUNK):
        part = slice(i, i + CHUNK)
        of, word, context, pair = doc[part], words[block.word_at[part]], words[before[part]], pairs[block.pair_at[part]]
        bucket, ratio = _odds(pair, context, word, size)
        odds[part] = (bucket.astype(np.uint64) << np.uint64(32)) | ratio.astype(np.float32).view(np.uint32)
        first, last = of[0], of[-1] + 1
        known[first:last] += np.bincount(of - first, word > 0)
        base[first:last] += np.bincount(of - first, np.log10((word + 1) / size))
        seen = train[of]
        deleted = _odds(pair[seen] - 1, context[seen] - 1, word[seen] - 1, size - 1)
        held += np.bincount(_cells(*deleted), minlength=len(held))
    ends = np.cumsum(block.lengths)
    out = pd.DataFrame({
        "doc_id": docs["doc_id"], "train": docs["train"], "n_tokens": block.lengths, "n_known": known.astype(np.int64),
        "train_tokens": total, "base_score": base,
        "odds": [_packed(np.sort(odds[b - n : b])) for b, n in zip(ends, block.lengths)],
        "deleted": False, "cells": None, "counts": None,
    })
    left = np.flatnonzero(held)
    held = {"train": True, "train_tokens": total, "odds": None, "cells": left.astype(np.int32), "counts": held[left].astype(np.int32), "deleted": True}
    return pd.concat([out.astype({"doc_id": object}), pd.DataFrame([held])], ignore_index=True)


def learn_weights(cells: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The weight of the bigram estimate for each context-frequency bucket, by expectation-maximisation."""
    weights, bucket, place = np.full(CONTEXTS, 0.5), cells // PLACES, cells % PLACES
    ratio = np.where(place > 0, 10.0 ** (place / PER_DECADE + LOWEST), 0.0)
    weights[0] = 0.0  # contexts that were never seen
    total = np.bincount(bucket, counts, CONTEXTS)
    for _ in range(rounds):
        w = weights[bucket]
        by_pair = np.bincount(bucket, counts * w * ratio / (w * ratio + 1 - w), CONTEXTS)
        weights = np.where(total > 0, by_pair / np.maximum(total, 1), weights).clip(0, 0.999)
    return weights


def score_texts(docs: DataFrame, train: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """log10 probability of every text under a model of the texts where ``train`` holds.

    Tokens are words, lower-cased in A-Z, and an end mark. A token's
    probability mixes its maximum-likelihood estimate after the token before
    it with its add-one unigram estimate. The weight depends on how often the
    context occurs. Weights are learned by deleted interpolation: each
    training token is predicted from all counts but its own.

    Texts are dealt into blocks. A block asks for the corpus counts of its
    distinct words and word pairs, so frequent ones travel once per block, and
    no task holds the model. All n-grams of all texts count. Only the learning of
    the weights rounds the ratios of the two estimates, to steps of 5%.

    Returns ``doc_id, train, n_tokens, n_known`` (tokens that training texts
    have), ``train_tokens, base_score`` (unigrams only) and ``score``. Null and
    empty texts are an end mark. Without training texts only the unigram
    estimate counts. Repeated rows are scored, and learned, as often as they occur.
    """
    # A row counts as some bytes, so that many empty texts are dealt out as well.
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    blocks, id_type = 1 + size // block_bytes, dict(docs.dtypes)["doc_id"]
    dealt = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    asked = dealt.groupBy("block").applyInPandas(
        lambda rows: _requests(rows, blocks),
        "block long, bucket long, words binary, word_counts array<int>, pairs binary, pair_counts array<int>",
    )
    answers = asked.groupBy("bucket").applyInPandas(
        _answers, "block long, bucket long, word_counts array<long>, pair_counts array<long>, known long, total long"
    )
    measured = written(
        dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
            _measured,
            f"doc_id {id_type}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
            "odds binary, deleted boolean, cells array<int>, counts array<int>",
        ),
        "language-model",
    )
    held = (
        measured.where("deleted").select(F.explode(F.arrays_zip("cells", "counts")).alias("c"))
        .groupBy("c.cells").agg(F.sum("c.counts").alias("n")).toPandas()  # at most CONTEXTS * PLACES rows
    )
    weights = learn_weights(held["cells"].to_numpy(int), held["n"].to_numpy(float))

    @F.pandas_udf("double")
    def gain(packed: pd.Series) -> pd.Series:
        def of(raw: bytes) -> float:
            odds = _unpacked(raw)
            w = weights[odds >> np.uint64(32)]
            return float(np.log10(w * odds.astype(np.uint32).view(np.float32) + 1 - w).sum())

        return packed.map(of).astype(float)

    return measured.where("not deleted").select(
        "doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score",
        (F.col("base_score") + gain("odds")).alias("score"),
    )

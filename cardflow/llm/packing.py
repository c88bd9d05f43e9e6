"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Twelve times the model width (4,096): the sequence length at which attention
# costs as much as everything else a model does for a token.
ATTENTION_LENGTH = 49_152
# Tokens that a task packs at a time; bounds its memory.
WINDOW = 1 << 22


def sequence_cost(length: int) -> float:
    """Training cost of one sequence, padding included, in units of a token's fixed cost."""
    return length * (1 + length / ATTENTION_LENGTH)


def best_fit(sizes: Sequence[int], lengths: Sequence[int]) -> tuple[list[int], list[int]]:
    """The bin of each piece, and the length of each bin.

    Pieces go in from the largest to the smallest, each into the open bin that
    it fills best. If none has room, the cheapest permitted length that holds
    the piece is opened. Long bins leave less padding but cost more attention,
    so the packing is tried with each permitted length as the shortest one to
    open. At the end every bin shrinks to the shortest length that holds its
    contents, and the packing with the least total cost wins.
    """
    lengths, order, best = sorted(lengths), sorted(range(len(sizes)), key=lambda i: -sizes[i]), None
    for shortest in lengths:
        room: list[tuple[int, int]] = []  # of each open bin, ascending
        bin_of, used = [0] * len(sizes), []
        for i in order:
            at = bisect_left(room, (sizes[i], -1))
            if at < len(room):
                left, k = room.pop(at)
            else:
                left, k = next(n for n in lengths if n >= max(sizes[i], shortest)), len(used)
                used.append(0)
            bin_of[i] = k
            used[k] += sizes[i]
            if left > sizes[i]:
                insort(room, (left - sizes[i], k))
        final = [lengths[bisect_left(lengths, n)] for n in used]
        cost = sum(map(sequence_cost, final))
        if best is None or cost < best[0]:
            best = cost, bin_of, final
    return best[1], best[2]


def cut(text: str | None, longest: int) -> list[tuple[int, str]]:
    """The pieces of a text with their sizes: ``longest`` tokens each, the last one fewer.

    Tokens are the words, then one end mark. White space goes with the word
    before it, so the pieces put together give the text.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = len(raw.split())
    if words < longest:
        return [(words + 1, text or "")]
    word = ~np.isin(np.frombuffer(raw, np.uint8), list(b" \t\n\v\f\r"))
    starts = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
    ends = [0, *starts[longest::longest].tolist(), len(raw)]
    pieces = [(longest, raw[a:b].decode("utf-8", "surrogatepass")) for a, b in zip(ends, ends[1:])]
    if words % longest == 0:
        return [*pieces, (1, "")]
    return [*pieces[:-1], (words % longest + 1, pieces[-1][1])]


def pack_sequences(docs: DataFrame, lengths: Sequence[int] = (2048, 4096, 8192)) -> DataFrame:
    """Fill training sequences with whole documents, or with pieces of long ones.

    Each task packs the documents that it reads, some million tokens at a
    time, so nothing is shuffled and memory doesn't depend on the input; only
    the last sequences of a task are fuller or emptier for it. Documents longer
    than the longest permitted length are cut into pieces.

    Returns a row for each piece: ``sequence_id``, ``sequence_length`` (padding
    included), ``offset`` (in the sequence), ``doc_id``, ``part`` (from 0),
    ``n_tokens`` (words, and an end mark after the last) and ``text``. Null and
    empty texts are one end mark. Repeated rows are packed as often as they
    occur.
    """
    longest = max(lengths)

    def packed(pieces: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        rows = pd.DataFrame(pieces, columns=["doc_id", "part", "n_tokens", "text"])
        bins, final = best_fit(rows["n_tokens"].tolist(), lengths)
        rows["sequence_id"] = np.array(bins, np.int64) + first
        rows["sequence_length"] = np.array(final, np.int32)[bins]
        rows = rows.sort_values("sequence_id", kind="stable")
        rows["offset"] = rows.groupby("sequence_id")["n_tokens"].cumsum() - rows["n_tokens"]
        return rows[["sequence_id", "sequence_length", "offset", "doc_id", "part", "n_tokens", "text"]], first + len(final)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, waiting, first = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                for part, (size, piece) in enumerate(cut(text, longest)):
                    pieces.append((doc_id, part, size, piece))
                    waiting += size
                if waiting >= WINDOW:
                    rows, first = packed(pieces, first)
                    yield rows
                    pieces, waiting = [], 0
        if pieces:
            yield packed(pieces, first)[0]

    return docs.select("doc_id", "text").mapInPandas(
        pack,
        f"sequence_id long, sequence_length int, offset int, doc_id {dict(docs.dtypes)['doc_id']}, part int, n_tokens int, text string",
    )

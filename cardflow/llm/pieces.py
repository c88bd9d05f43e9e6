"""Encoding texts into the tokens of a SentencePiece vocabulary, and back."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardflow.llm.common import free_name

# Stands for a space in pieces.
SPACE = "▁"
PART_START = re.compile(f"(?<!{SPACE}){SPACE}")
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Characters of a text that are cut into parts at a time.
CHUNK = 1 << 20
# Longer parts are encoded anew each time. So many shorter ones, prefixes and neighbours are remembered at most.
LONGEST_KEPT, MOST_KEPT = 40, 400_000


class PieceTable(dict):
    """The tokens of each part of a text, as little-endian 32-bit numbers.

    Encoding merges neighbouring pieces, the best-scored first, the left one of
    equals. What it makes of a text ends in one certain piece, whatever
    follows, and two pieces stand next to each other if and only if their own
    characters merge into just these two. So one pass finds each prefix's last
    piece, among those that an automaton sees ending there.
    """

    def __init__(self, model: bytes):
        read = SentencePieceProcessor(model_proto=model)
        ids = range(read.get_piece_size())
        special = lambda i: read.is_control(i) or read.is_unknown(i) or read.is_unused(i) or read.is_byte(i)
        id_of = {read.id_to_piece(i): i for i in ids if not special(i)}
        self.score = {piece: read.get_score(i) for piece, i in id_of.items()}
        byte_ids = [read.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        token = lambda i: i.to_bytes(4, "little")
        self.token_of = {piece: token(i) for piece, i in id_of.items()}
        self.byte_tokens, self.start, self.end = [*map(token, byte_ids)], token(read.bos_id()), token(read.eos_id())
        self.bytes_of = [b"" if special(i) else read.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(byte_ids):
            self.bytes_of[i] = bytes([b])
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.ending: dict[str, list[str] | None] = dict.fromkeys(p[:i] for p in id_of for i in range(len(p) + 1))
        self.last = {"": ("", "")}
        # No piece goes on with a space behind another character, so a text is encoded in parts.
        # Letters and other characters are parted too, unless the vocabulary has a piece with both.
        mixed = re.compile(f"[{LETTERS}][^{LETTERS}{SPACE}]|[^{LETTERS}{SPACE}][{LETTERS}]")
        whole = any(map(mixed.search, id_of))
        self.part = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if whole else f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}]+|{SPACE}+")

    def after(self, state: str, character: str) -> str:
        """The automaton's next state: the longest end of the text so far that some piece begins with."""
        state += character
        while state not in self.ending:
            state = state[1:]
        return state

    def ending_in(self, state: str) -> list[str]:
        """The pieces that end where the automaton is in this state; those that merging never makes are left out."""
        if self.ending[state] is None:
            ends = (state[i:] for i in range(len(state) - 1))
            self.ending[state] = [e for e in ends if e in self.score and self.last_merge(e)]
        return self.ending[state]

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that a piece is merged from; None if its characters end up otherwise."""
        if piece not in self.halves:
            parts, halves = list(piece), None
            while len(parts) > 1:
                pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
                if not pairs:
                    halves = None
                    break
                i = min(pairs)[1]
                halves = parts[i], parts[i + 1]
                parts[i : i + 2] = ["".join(halves)]
            self.halves[piece] = halves
        return self.halves[piece]

    def may_meet(self, left: str, right: str) -> bool:
        """Whether the characters of two pieces merge into these two.

        Goes back in time: undoes the later merge of the two, and looks whether
        what then stood at the border would have merged across it before.
        """
        key = left, right
        apart = self.neighbours.get(key)
        if apart is None:
            score, apart = self.score, left + right not in self.score
            while apart and (len(left) > 1 or len(right) > 1):
                undo_left = len(right) == 1 or len(left) > 1 and score[left] < score[right]
                if undo_left:
                    merged, left = score[left], self.last_merge(left)[1]
                else:
                    merged, right = score[right], self.last_merge(right)[0]
                across = score.get(left + right)
                apart = across is None or (across <= merged if undo_left else across < merged)
            if len(self.neighbours) >= MOST_KEPT:
                self.neighbours.clear()
            self.neighbours[key] = apart
        return apart

    def __missing__(self, part: str) -> bytes:
        """The tokens of a part: each prefix's last piece, followed back from the end.

        Words begin alike, so what is found for their prefixes is kept.
        """
        short = len(part) <= LONGEST_KEPT
        last, keys = (self.last, [part[:i] for i in range(len(part) + 1)]) if short else ({0: ("", "")}, range(len(part) + 1))
        known = len(part)
        while keys[known] not in last:
            known -= 1
        state = last[keys[known]][1]
        for at in range(known + 1, len(part) + 1):
            state = self.after(state, part[at - 1])
            found = part[at - 1]
            for piece in self.ending[state] or self.ending_in(state):
                before = last[keys[at - len(piece)]][0]
                if not before or self.may_meet(before, piece):
                    found = piece
                    break
            last[keys[at]] = found, state
        tokens, at = [], len(part)
        while at:
            piece = last[keys[at]][0]
            tokens.append(self.token_of.get(piece) or b"".join(self.byte_tokens[b] for b in piece.encode()))
            at -= len(piece)
        out = b"".join(reversed(tokens))
        if short:
            if len(self) >= MOST_KEPT:
                self.clear()
            if len(last) >= MOST_KEPT:
                self.last = {"": ("", "")}
            self[part] = out
        return out

    def encode(self, text: str | None) -> bytes:
        """The start token, the text's tokens, and the end token."""
        text = SPACE + text.replace(" ", SPACE) if text else ""
        out, at = [self.start], 0
        while at < len(text):
            cut = PART_START.search(text, at + CHUNK)
            until = cut.start() if cut else len(text)
            out += map(self.__getitem__, self.part.findall(text, at, until))
            at = until
        return b"".join([*out, self.end])

    def decode(self, ids: bytes | None) -> str:
        """The text of tokens; bytes that aren't UTF-8 give replacement characters."""
        numbers = np.frombuffer(ids or b"", "<u4")
        text = b"".join(
            b"".join(map(self.bytes_of.__getitem__, numbers[i : i + CHUNK].tolist())) for i in range(0, len(numbers), CHUNK)
        )
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def table_of(model: bytes) -> PieceTable:
    """The table of a model file's contents, made once in each process."""
    return PieceTable(model)


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", tokens: str = "tokens", text_back: str | None = None) -> DataFrame:
    """Add each text's tokens as ``tokens``: 32-bit little-endian numbers, a start token first and an end token last.

    The tokens are those of the SentencePiece library for the same model, for
    models that merge pieces by score, keep texts as they are and fall back to
    bytes. Null counts as empty, and repeated rows are encoded each. With
    ``text_back``, the text that the tokens give back is added under this name.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.pandas_udf("tokens binary, back string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = table_of(model.value)
        for batch in batches:
            ids = [table.encode(t) for t in batch]
            yield pd.DataFrame({"tokens": ids, "back": [table.decode(i) if text_back else None for i in ids]}, dtype=object)

    names = [tokens, text_back] if text_back else [tokens]
    found = docs.withColumn(found_name := free_name(docs, "encoded"), encode(text))
    return found.withColumns({n: F.col(found_name)[part] for n, part in zip(names, ("tokens", "back"))}).drop(found_name)


def decode_tokens(docs: DataFrame, model_file: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Add the text of each row's ``tokens``; null counts as no tokens."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = table_of(model.value)
        for batch in batches:
            yield pd.Series([table.decode(ids) for ids in batch], dtype=object)

    return docs.withColumn(text, decode(tokens))

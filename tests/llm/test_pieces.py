import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cardflow.llm import pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.model_path())


def tokens(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_same_tokens_and_text_as_the_library(library):
    """Runs of one character, pieces in odd order, and characters outside the vocabulary."""
    rng = random.Random(1)
    table = pieces.table_of(open(pieces.model_path(), "rb").read())
    known = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = [c * n + end for c in " a\n-é" for n in range(60) for end in ("", "word", " x")]
    texts += ["".join(rng.choices(known, k=rng.randint(1, 6))) for _ in range(3000)]
    texts += ["".join(rng.choices("abdeinor  .,\n\t▁é日本😀\x00ü1_", k=rng.randint(1, 60))) for _ in range(3000)]
    texts += ["<s>", "<unk></s>", "<0x41>", "x" * 5000, "日本" * 3000]
    for text in texts:
        ids = table.encode(text)
        assert tokens(ids) == library.encode(text, add_bos=True, add_eos=True)
        assert table.decode(ids) == library.decode(tokens(ids))


def test_long_texts_are_cut_between_parts(library, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK", 50)
    table = pieces.table_of(open(pieces.model_path(), "rb").read())
    text = "The  quick brown fox,   jumps.\nOver " * 40
    ids = table.encode(text)
    assert tokens(ids) == library.encode(text, add_bos=True, add_eos=True)
    assert table.decode(ids) == text


def test_documents_and_back(library, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    encoded = pieces.encode_texts(docs, pieces.model_path(), text_back="mix")
    rows = pieces.decode_tokens(encoded, pieces.model_path(), text="decoded").collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        assert tokens(row.tokens) == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == row.mix == (row.text or "")
    assert encoded.limit(0).count() == 0

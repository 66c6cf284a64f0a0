"""Packing: every token once, no overfull sequence, ids as the tokenizer gives them."""

import numpy as np
from tokenizers import Tokenizer

from logloom.llm import packing


def test_assign_places_every_token_once():
    draw = np.random.default_rng(2)
    for lengths in (draw.integers(1, 300, 200), np.array([64] * 5), np.array([1]), np.array([63, 63, 2]), np.array([1000, 64, 1])):
        pieces = packing.assign(lengths, 64)
        for i, length in enumerate(lengths):
            own = sorted((start, size) for document, start, size, _, _ in pieces if document == i)
            assert [s for s, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist() and sum(n for _, n in own) == length
        sequences = {}
        for _, _, size, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
            assert sequences.get(sequence, 0) == offset
            sequences[sequence] = offset + size
        assert max(sequences.values()) <= 64 and len(sequences) == -(-int(lengths.sum()) // 64)


def test_long_documents_are_spread_evenly():
    pieces = packing.assign(np.array([40] * 4 + [4] * 40), 80)
    assert sorted(seq for doc, _, _, seq, _ in pieces if doc < 4) == [0, 1, 2, 3]


def test_ids_round_trip(documents):
    texts = ["Hello, it's  me\n", None, "", "naïve 漢字 <|endoftext|> Á don't", "word " * 5000, "x" * 9000, " a　b"]
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    rows = packing.pack(documents(texts).withColumnRenamed("lang", "ids"), packing.tokenizer_path(), capacity=512).collect()
    for i, text in enumerate(texts):
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    assert packing.pack(documents([]), packing.tokenizer_path()).count() == 0

"""Vectorised text helpers against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logloom.llm import bytestext as bt
from logloom.llm import jaccard, packing

TEXTS = st.lists(st.none() | st.text(alphabet="aB é\t\n漢.", max_size=30), max_size=8)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(TEXTS, st.sampled_from([1, 7, 10_000]))
def test_words_and_shingles_match_python(texts, size):
    seen = {}
    for first, data, offsets in bt.chunks(pa.array(texts, pa.string()), size):
        starts, ends, rows = bt.word_spans(data, offsets)
        got = [(int(r), bytes(data[s:e]).decode()) for s, e, r in zip(starts, ends, rows)]
        own = texts[first : first + len(offsets) - 1]
        assert got == [(i, w) for i, t in enumerate(own) for w in words(t)]
        prints, owner = bt.shingles(bt.Fingerprints(data).of(starts, ends), rows, len(own), 3)
        expected = [(i, tuple(w[k : k + 3])) for i, t in enumerate(own) if (w := words(t)) for k in range(max(1, len(w) - 2))]
        assert owner.tolist() == [i for i, _ in expected]
        for value, (_, shingle) in zip(prints.tolist(), expected):
            assert seen.setdefault(shingle, value) == value
    assert len(set(seen.values())) == len(seen)


def test_equal_substrings_have_equal_fingerprints_anywhere():
    data = np.frombuffer(b"xxabcdabcd", np.uint8)
    prints = bt.Fingerprints(data)
    assert prints.of(np.array([2]), np.array([6])) == prints.of(np.array([6]), np.array([10]))
    assert prints.windows(4)[2] == prints.windows(4)[6] and len(prints.windows(4)) == 7
    assert len(prints.windows(11)) == 0


def test_sliced_column_and_ranges():
    column = pa.array(["zz", "a b", None, "c"]).slice(1)
    data, offsets = bt.utf8_buffer(column)
    assert bytes(data[offsets[0] : offsets[-1]]) == b"a bc"
    assert bt.ranges(np.array([5, 1, 9]), np.array([2, 0, 3])).tolist() == [5, 6, 9, 10, 11]


def test_crafted_long_words_stay_apart(documents):
    """Two different words of 1,024 letters, made so that their sums agree under any odd base."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    texts = ["".join("ab"[s ^ flip] for s in signs) for flip in (0, 1)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    first, second = bt.Fingerprints(data).of(np.array([0, 1024]), np.array([1024, 2048]))
    assert first != second
    rows = packing.pack(documents(texts), packing.tokenizer_path()).collect()
    expected = [Tokenizer.from_file(packing.tokenizer_path()).encode(t, add_special_tokens=False).ids + [packing.END_ID] for t in texts]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in sorted(rows, key=lambda r: r.doc_id)] == expected
    assert len({r.component_id for r in jaccard.near_duplicates(documents(texts)).collect()}) == 2

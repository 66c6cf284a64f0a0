"""Token alignment against the tokenizers run on each whole text."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from logloom.llm import alignment

TEXTS = [
    None, "", " ", "  two  spaces ", "Hello world, it's me", "naïve 漢字 test　wide", "a\n\nb \n c\t d", "<|endoftext|> and <s> stay text", "under▁score",
    "x" * 5000, "word " * 3000, "tail  ", "  nbsp  x", "  em", "🙂 🙂🙂", "nul\x00 byte", "Hello world, it's me", "don't 'll 've",
]


def plain(own, text):
    """Tokens, groups and links of one text, from offsets held in dictionaries."""
    if not text:
        return [], [], [], []
    a, b = own.a.encode(" " + text, add_special_tokens=False).ids, own.b.encode(text)
    if not (b"".join(own.a_bytes[i] for i in a) == b"".join(own.b_bytes[i] for i in b) == (" " + text).encode()):
        return [], [], [], []
    ends = []
    for tokens, ids in ((own.a_bytes, a), (own.b_bytes, b)):
        total, places = 0, {}
        for k, i in enumerate(ids):
            total += len(tokens[i])
            places[total] = k
        ends.append(places)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        k, m = ends[0][end], ends[1][end]
        groups.append(",".join(map(str, a[i : k + 1])) + "|" + ",".join(map(str, b[j : m + 1])))
        links.append((a[k], b[m]))
        i, j = k + 1, m + 1
    return a, b, groups, links


def test_documents_equal_whole_text_alignment(spark, documents, write_table):
    draw = random.Random(5)
    parts = ["the", " ", "  ", "\n", "word", "Ünï", "漢", "　", " ", "'s", ".", "12", "🙂", " a", "\t", " ", "é "]
    texts = TEXTS + ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(200)]
    own = alignment.Aligner(*alignment.read_tokenizers(*alignment.tokenizer_files()))
    expected = [plain(own, text) for text in texts]
    counts = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = alignment.aligned_documents(spark, write_table(documents=documents(texts).withColumnRenamed("lang", "links"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        a, b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), texts[row.doc_id]
        assert row.count_sum == sum(counts[x] for x in links) and row.n_best == sum(counts[x] == most[x[1]] for x in links)
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert next(r for r in rows if r.doc_id == 8).n_a == 0


def test_common_ends():
    draw = random.Random(6)
    for _ in range(300):
        a, b = (np.array(sorted(draw.sample(range(60), draw.randrange(0, 40))) + [60]) for _ in range(2))
        i, j = alignment.common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table(spark, documents, write_table):
    assert alignment.aligned_documents(spark, write_table(documents=documents([]))).count() == 0


def test_links_are_summed_in_bounded_memory():
    sizes = np.random.default_rng(1).integers(0, 3000, 4000)
    sizes[[5, -1]] = 0, alignment.JUDGED_LINKS + 7
    offsets = np.append(0, np.cumsum(sizes))
    links = np.random.default_rng(2).integers(0, 1000, offsets[-1]).astype(np.int32)
    column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(links))[3:]
    counts = np.arange(1000) ** 3
    tracemalloc.start()
    n_odd, total = alignment.sums_of_links(column, counts % 2 == 1, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    rows = [links[a:b] for a, b in zip(offsets[3:], offsets[4:])]
    assert total.tolist() == [int(counts[x].sum()) for x in rows]
    assert n_odd.tolist() == [int((x % 2).sum()) for x in rows]
    assert peak < 8 * len(links)  # less than one number for each link

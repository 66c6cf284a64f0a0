"""Vectorised work on UTF-8 text: words, shingles and substring fingerprints.

Arrow hands a task thousands of texts in one buffer.  The helpers here work on
that buffer with numpy, a bounded number of bytes at a time, instead of looping
over words in Python.  A substring's fingerprint is a polynomial in its bytes
modulo 2**64, taken from prefix sums, so any span costs one subtraction.  Long
substrings can be made to collide under such a sum, so they get a digest instead.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 1 << 20
LONG_SPAN = 256

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    name = str(base)
    if len(_powers.get(name, ())) < count:
        steps = np.full(max(count, CHUNK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Fingerprints:
    """Fingerprints of any substrings of one byte buffer."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(data) + 1)[: len(data)], out=self.sums[1:])
        self.inverse = _power_table(pow(BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal substrings get equal values wherever they start."""
        values = mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
        for i in np.flatnonzero(ends - starts > LONG_SPAN):
            digest = hashlib.blake2b(np.ascontiguousarray(self.data[starts[i] : ends[i]]), digest_size=8).digest()
            values[i] = int.from_bytes(digest, "little")
        return values

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of every substring of ``width`` bytes, by its start."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


class Numbering:
    """Numbers distinct fingerprints from 0 on, in the order in which they turn up."""

    def __init__(self):
        self.prints, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.prints)

    def number(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each fingerprint, and where each new one stands first, in the order of their numbers."""
        distinct, first, inverse = np.unique(prints, return_index=True, return_inverse=True)
        at = np.searchsorted(self.prints, distinct)
        known = at < len(self.prints)
        known[known] = self.prints[at[known]] == distinct[known]
        new = np.flatnonzero(~known)
        numbers = np.empty(len(distinct), np.int64)
        numbers[known] = self.numbers[at[known]]
        numbers[new] = np.arange(len(self.prints), len(self.prints) + len(new))
        self.prints = np.insert(self.prints, at[new], distinct[new])
        self.numbers = np.insert(self.numbers, at[new], numbers[new])
        return numbers[inverse], first[new]


def utf8_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes, offsets from 0.

    A longer text makes a run of its own.
    """
    data, offsets = utf8_buffer(column)
    row = 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of non-separator bytes within a row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = inside[1:] != inside[:-1]
    begins, ends = edge & inside[1:], edge & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word that runs over the end of its row
    begins[cuts] = ends[cuts] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(offsets, starts, side="right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``width`` words in a row, with their rows, in row order.

    A row with fewer words has one shingle, its whole sequence.
    """
    counts, whole = np.bincount(rows, minlength=n_rows), max(0, len(words) - width + 1)
    heads = np.append(True, rows[1:] != rows[:-1])[: len(words)]
    heads[:whole] |= rows[:whole] == rows[len(words) - whole :]
    total = words.copy()
    for step in range(1, width):
        total *= np.uint64(BASE)
        total[:-step] += words[step:] * (rows[step:] == rows[:-step])
    owner = rows[heads]
    return mix(total[heads] + np.minimum(counts[owner], width).astype(np.uint64)), owner


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` over all pairs."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)

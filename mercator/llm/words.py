"""Words of many texts at once, as numpy arrays.

Python tasks receive texts as Arrow columns. Splitting them with a Python loop
costs far more than the work that follows, so words are found on the UTF-8
bytes of a whole block of texts: a byte table says which bytes belong to
words, and a word's 64-bit hash comes from prefix sums over its bytes. Every
separator used here is an ASCII character, so bytes and characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in blocks of about this many bytes; the arrays made for a
# block need some 60 times as much memory. A longer text is a block alone.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (splitmix64's last steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words, and the value each byte adds to a word's hash."""

    in_word: np.ndarray
    value: np.ndarray


def _alphabet(separators: list[int], lower: bool) -> Alphabet:
    in_word = np.ones(256, bool)
    in_word[separators] = False
    value = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    return Alphabet(in_word, value)


_SPACES = [0x20, *range(0x09, 0x0E)]
_NOT_ALPHANUMERIC = [c for c in range(0x80) if not chr(c).isalnum()]

#: Runs without ASCII white space, as written.
SPACED = _alphabet(_SPACES, lower=False)
#: Runs without ASCII white space, A-Z taken as a-z.
SPACED_LOWER = _alphabet(_SPACES, lower=True)
#: Runs of letters and digits (any non-ASCII character counts), A-Z taken as a-z.
ALPHANUMERIC_LOWER = _alphabet(_NOT_ALPHANUMERIC, lower=True)


@dataclass(frozen=True)
class Words:
    """Words of a block of texts, in order.

    Word i spans bytes `starts[i]:ends[i]` of `data`; text t holds words
    `first[t]:first[t + 1]` and bytes `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def sequences(self, length: int, multiplier: int = 0xD1342543DE82EF95) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `length` words within one text, and the first word of each."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(self.hashes)) + length <= last)
        m, total = np.uint64(multiplier), np.zeros(len(at), np.uint64)
        for k in range(length):
            total = total * m + self.hashes[at + k]
        return mix(total), at


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > BLOCK_BYTES * 2:  # a very long text; not worth keeping
        return tuple(_power_table(b, n) for b in (_BASE, _BASE_INVERSE))
    if len(_powers[0]) < n:
        _powers[:] = [_power_table(b, BLOCK_BYTES * 2) for b in (_BASE, _BASE_INVERSE)]
    return _powers[0][:n], _powers[1][:n]


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def split(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Words of the texts that `offsets` cuts out of the UTF-8 bytes `data`."""
    inside = alphabet.in_word[data]
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~bounds[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~bounds[1:] if len(data) else inside
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, span_hashes(data, starts, ends, alphabet), np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end."""
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.value[data] * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive blocks of whole texts; null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_blocks(texts: pa.Array, alphabet: Alphabet) -> Iterator[tuple[int, Words]]:
    """(first row, words) of consecutive blocks of an Arrow column of texts."""
    for row, data, offsets in text_blocks(texts):
        yield row, split(data, offsets, alphabet)


def joined(words: Words, keep: np.ndarray) -> list[str]:
    """Each text's words where `keep` is true, one space between them."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    stops = np.cumsum(sizes)
    data = np.append(words.data, np.uint8(0))[np.arange(sizes.sum()) + np.repeat(starts - stops + sizes, sizes)]
    data[stops - 1] = ord(" ")
    ends = np.append(0, stops)[np.append(0, np.cumsum(keep))[words.first]]
    data = data.tobytes()
    return [data[a : max(a, b - 1)].decode() for a, b in zip(ends.tolist(), ends[1:].tolist())]

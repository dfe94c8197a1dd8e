"""Byte-pair encoding and decoding of whole texts.

A word short enough for it is merged on a contiguous array: its parts and the
rank of every adjacent pair lie side by side; the smallest rank is found by a
scan, the boundary between its two parts is deleted and the ranks on either
side are looked up again. Longer words (unbroken data, long runs of spaces)
keep the pairs in a heap instead, which gives the same merges without a scan
per merge. Words repeat, so each task remembers the ids of recent ones.

The vocabulary is a byte-level BPE in the JSON form of the `tokenizers`
library; ids equal that library's, special tokens in a text included.

Rows: null and empty texts have no tokens and decode to ''. Repeated rows are
encoded alike; all other columns pass through. A column named like an output
is replaced.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches, with_column

# How byte-level BPE cuts a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space and the runs between it. No word of WORD_PATTERN crosses from one
# run to the next, so whole runs can be remembered, and `re` finds them faster.
RUN_PATTERN = re.compile(r" ?\S+|\s+(?!\S)|\s+")

# Characters that `re` takes for white space and WORD_PATTERN does not.
NOT_QUITE_SPACES = "\x1c\x1d\x1e\x1f"

# Longest word, in bytes, merged by scanning; longer ones use a heap.
SCAN_BYTES = 128

# Words, and runs, that a task remembers before it starts afresh (about 200 bytes each).
REMEMBERED = 300_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: str):
        """`vocabulary`: the text of a tokenizer's JSON file."""
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.rank_after: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 1)]
        self.merged = []  # by rank
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank_after[ids[left]][ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.words = regex.compile(WORD_PATTERN).findall
        self.known_words: dict[str, tuple[int, ...]] = {}
        self.known_runs: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        if self.special_pattern and any(s in text for s in self.special):
            for piece in self.special_pattern.split(text):
                if piece in self.special:
                    ids.append(self.special[piece])
                else:
                    self._encode_plain(piece, ids)
        else:
            self._encode_plain(text, ids)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        if any(c in text for c in NOT_QUITE_SPACES):
            ids += self._encode_run(text)
            return
        known = self.known_runs
        for run in RUN_PATTERN.findall(text):
            found = known.get(run)
            if found is None:
                found = self._remember(known, run, self._encode_run(run))
            ids += found

    def _encode_run(self, run: str) -> list[int]:
        ids, known = [], self.known_words
        for word in self.words(run):
            ids += known.get(word) or self._remember(known, word, self.merge_word(word.encode()))
        return ids

    @staticmethod
    def _remember(known: dict[str, tuple[int, ...]], key: str, ids: list[int]) -> tuple[int, ...]:
        """Keep `ids` as a tuple, which Python's garbage collector need not visit."""
        found = tuple(ids)
        if len(key) <= SCAN_BYTES:
            if len(known) >= REMEMBERED:
                known.clear()
            known[key] = found
        return found

    def merge_word(self, word: bytes) -> list[int]:
        parts = [self.byte_ids[b] for b in word]
        return self._merge_by_scan(parts) if len(parts) <= SCAN_BYTES else self._merge_by_heap(parts)

    def _merge_by_scan(self, parts: list[int]) -> list[int]:
        after, merged, none = self.rank_after, self.merged, len(self.merged)
        ranks = [after[a].get(b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != none:
            i = ranks.index(lowest)
            parts[i] = new = merged[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = after[parts[i - 1]].get(new, none)
            if i < len(ranks):
                ranks[i] = after[new].get(parts[i + 1], none)
        return parts

    def _merge_by_heap(self, parts: list[int]) -> list[int]:
        ranks, n = self.rank_after, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := ranks[parts[i]].get(parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            # A pair changed since it was queued no longer has this rank.
            if parts[i] < 0 or j >= n or ranks[parts[i]].get(parts[j]) != rank:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := ranks[parts[k]].get(parts[after[k]])) is not None:
                    heapq.heappush(heap, (r, k))
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> BytePairCodec:
    """One codec for a Python worker, kept from task to task."""
    return BytePairCodec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column `ids`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec, flat, ends = _codec(shared.value), [], [0]
        for value in batch.column(text):
            flat += codec.encode(value.as_py() or "")
            ends.append(len(flat))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(flat, np.int32)))
        return with_column(batch, ids, lists)

    return map_batches(docs, encode, {ids: T.ArrayType(T.IntegerType())})


def decode_texts(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that every array of token ids stands for as a column `text`."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(shared.value)
        return with_column(batch, text, pa.array(list(_decoded(codec, batch.column(ids))), pa.string()))

    return map_batches(tokens, decode, {text: T.StringType()})


def _decoded(codec: BytePairCodec, lists: pa.Array) -> Iterator[str]:
    flat = lists.values.to_numpy(zero_copy_only=False)
    ends = lists.offsets.to_numpy()
    for row, (start, end) in enumerate(zip(ends, ends[1:])):
        yield codec.decode(flat[start:end].tolist()) if lists[row].is_valid else ""

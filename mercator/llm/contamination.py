"""Training documents that contain passages of benchmark items.

A window is `window` consecutive words of an item, or the whole item when it
is shorter. Each block of training texts gets a suffix array of its words,
cut to the window's length: the word positions, sorted by the words that
follow. Every suffix of every item is then looked up in it by binary search,
and neighbouring hits are joined to the longest matches: stretches of a text all
of whose windows stand in the item, with the place there of the first. A position
whose next words are not all benchmark words cannot match any suffix and is
left out of the array.

Benchmark items are sent to the executors in parts of bounded size, one part
after another, so their number is not limited by an executor's memory.

Rows: null and empty texts have no words and no matches. Repeated rows are
judged alike. A benchmark item without text is ignored; items that share an id
count as one item; an item without id can mark words, but is not named or
counted. Columns that have an output's name are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches, with_column
from mercator.llm.words import ALPHANUMERIC_LOWER, Words, word_blocks

WINDOW = 13

# Benchmark text searched for in one pass over the documents.
PART_BYTES = 16 << 20

MATCH = "struct<item_id:string,item_word:int,doc_word:int,n_words:int>"


@dataclass(frozen=True)
class SuffixGroup:
    """Item suffixes cut to one length: distinct keys, the items that hold each, and its first place there."""

    length: int
    keys: np.ndarray
    first: np.ndarray
    item: np.ndarray
    item_word: np.ndarray


@dataclass(frozen=True)
class BenchmarkPart:
    item_ids: list[str | None]
    vocabulary: np.ndarray
    groups: list[SuffixGroup]


def _keys(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The `length` word ids from each position on, as byte strings that sort as the ids do."""
    rows = np.empty((len(at), length), ">u4")
    for k in range(length):
        rows[:, k] = ids[at + k]
    return rows.view(f"S{4 * length}").ravel()


def index_items(item_ids: list[str | None], texts: list[str | None], window: int) -> BenchmarkPart:
    blocks = list(word_blocks(pa.array(texts, pa.string()), ALPHANUMERIC_LOWER))
    hashes = np.concatenate([w.hashes for _, w in blocks] or [np.zeros(0, np.uint64)])
    counts = np.concatenate([w.counts for _, w in blocks] or [np.zeros(0, np.int64)])
    vocabulary, ids = np.unique(hashes, return_inverse=True)
    ends = np.cumsum(counts)
    item, last = np.repeat(np.arange(len(counts)), counts), np.repeat(ends, counts)
    size = np.minimum(np.repeat(counts, counts), window)
    groups = []
    for length in np.unique(size):
        at = np.flatnonzero((size == length) & (np.arange(len(ids)) + length <= last))
        keys, which = np.unique(_keys(ids + 1, at, int(length)), return_inverse=True)
        order = np.argsort(which, kind="stable")
        # One place in each item is enough to find all matches.
        order = order[np.append(True, (np.diff(which[order]) != 0) | (np.diff(item[at][order]) != 0))[: len(order)]]
        first = np.searchsorted(which[order], np.arange(len(keys) + 1))
        start = np.repeat(ends - counts, counts)[at]
        groups.append(SuffixGroup(int(length), keys, first, item[at][order], (at - start)[order]))
    return BenchmarkPart(item_ids, vocabulary, groups)


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group its index, and the position within it, once per member."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def search(words: Words, part: BenchmarkPart) -> np.ndarray:
    """Longest verbatim matches, as rows (text, item, item word, word of the text, words)."""
    found = [np.zeros((0, 5), np.int64)]
    if not len(part.vocabulary) or not len(words.hashes):
        return found[0]
    near = np.minimum(np.searchsorted(part.vocabulary, words.hashes), len(part.vocabulary) - 1)
    ids = np.where(part.vocabulary[near] == words.hashes, near + 1, 0)
    here = np.arange(len(ids))
    stop = np.append(np.flatnonzero(ids == 0), len(ids))
    run = np.minimum(stop[np.searchsorted(stop, here)], np.repeat(words.first[1:], words.counts)) - here
    text = words.text_of_word()
    for g in part.groups:
        at = np.flatnonzero(run >= g.length)
        suffixes = _keys(ids, at, g.length)
        order = np.argsort(suffixes, kind="stable")
        suffixes, at = suffixes[order], at[order]
        low, high = (np.searchsorted(suffixes, g.keys, side) for side in ("left", "right"))
        key, nth = _expand(high - low)
        place = at[low[key] + nth]
        hit, nth = _expand(np.diff(g.first)[key])
        source = g.first[key[hit]] + nth
        place = place[hit]
        found.append(_joined(text[place], g.item[source], g.item_word[source], place - words.first[text[place]], g.length))
    return np.concatenate(found)


def _joined(text, item, item_word, doc_word, length: int) -> np.ndarray:
    """Windows of one item that follow each other in the text, joined to one match."""
    order = np.lexsort((doc_word, item, text))
    text, item, item_word, doc_word = (x[order] for x in (text, item, item_word, doc_word))
    if not len(text):
        return np.zeros((0, 5), np.int64)
    goes_on = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(doc_word) == 1)
    first = np.flatnonzero(np.append(True, ~goes_on))
    n = np.diff(np.append(first, len(text))) + length - 1
    return np.stack([text[first], item[first], item_word[first], doc_word[first], n], axis=1)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add `n_words`, `n_hit` (words inside a match) and `matches` (longest verbatim ones, with places)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    spark = docs.sparkSession
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "matches": F.array().cast(f"array<{MATCH}>")})
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()
        part = spark.sparkContext.broadcast(index_items([r.item_id for r in rows], [r.text for r in rows], window))
        out = map_batches(out, _adder(part, text), {"n_words": T.LongType(), "n_hit": T.LongType(), "matches": out.schema["matches"].dataType})
    return out


def _adder(part, text: str):
    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = batch.column("matches").to_pylist()
        n_words, n_hit = np.zeros(batch.num_rows, np.int64), batch.column("n_hit").to_numpy(zero_copy_only=False).copy()
        names = part.value.item_ids
        for row, words in word_blocks(batch.column(text), ALPHANUMERIC_LOWER):
            n_words[row : row + len(words.counts)] = words.counts
            found = search(words, part.value)
            for t, item, item_word, doc_word, n in found.tolist():
                matches[row + t].append({"item_id": names[item], "item_word": item_word, "doc_word": doc_word, "n_words": n})
            for t in np.unique(found[:, 0]).tolist():
                n_hit[row + t] = _covered(matches[row + t])
        batch = with_column(batch, "n_words", pa.array(n_words))
        batch = with_column(batch, "n_hit", pa.array(n_hit))
        return with_column(batch, "matches", pa.array(matches, batch.schema.field("matches").type))

    return add


def _covered(matches: list[dict]) -> int:
    total = end = 0
    for start, n in sorted((m["doc_word"], m["n_words"]) for m in matches):
        total += max(0, start + n - max(start, end))
        end = max(end, start + n)
    return total


def is_contaminated(least_percent: int = 5):
    """True where matches cover at least `least_percent` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, in their own columns, without those that benchmark passages make up in part."""
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    judged = find_benchmark_matches(docs.withColumnsRenamed(names), benchmark, text=names["text"])
    return judged.where(~is_contaminated()).select(*(F.col(new).alias(old) for old, new in names.items()))

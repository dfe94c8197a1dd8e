"""Removal of passages that stand earlier in the corpus.

A window is a run of consecutive words of one document. Two passes find those
that repeat. The first fills a count-min sketch: each partition counts into its
own cells, and the cells are summed. It does not count all windows but their
anchors, the smallest hash among the shorter runs inside a window: equal
windows have equal anchors, so an anchor is seen at least as often as any
window it stands for, and there are far fewer of them. A sketch never counts
too little, so the second pass needs to group only windows whose anchor is
estimated to repeat, and loses none. It keeps the first place of each.

The sketch has a fixed number of cells, which is what every executor receives.
When a corpus outgrows it, more windows reach the exact grouping; the result
stays the same.

Rows: null and empty texts have no words. Documents shorter than a window lose
nothing. Rows that share a doc_id count as one document. Rows without doc_id
are kept whole and not compared. Other columns pass through, and those named
like an output are replaced. Windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.llm.arrow_maps import free_name, map_batches, with_column
from mercator.llm.words import SPACED, Words, joined, mix, word_blocks

WINDOW = 20
ANCHOR_WORDS = 8

# Log2 of the cells in each of the sketch's two rows, one bit each once merged.
CELL_BITS = 27
SEGMENTS = 512  # parts of the sketch that are merged apart

_ROWS = 2
_SEGMENT_CELLS = (_ROWS << CELL_BITS) // SEGMENTS


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """`pick` (np.minimum or np.maximum) over each `width` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, the anchor of each, and every place an anchor was taken from."""
    runs = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    hashes, at = words.sequences(ANCHOR_WORDS)
    runs[at] = hashes
    last = np.repeat(words.first[1:], words.counts)
    starts = np.flatnonzero(np.arange(len(runs)) + window <= last)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    width = window - ANCHOR_WORDS + 1
    least = np.zeros(len(runs) + width - 1, np.uint64)  # shifted, so that the largest looks back
    least[starts + width - 1] = _sliding(runs, width, np.minimum)[starts]
    taken = _sliding(least, width, np.maximum) == runs
    return starts, least[starts + width - 1], runs[taken & (runs != np.iinfo(np.uint64).max)]


def _cells(anchors: np.ndarray) -> list[np.ndarray]:
    """The anchors' cell in each row of the sketch."""
    down = np.uint64(64 - CELL_BITS)
    return [(mix(anchors + np.uint64(r)) >> down).astype(np.int64) + (r << CELL_BITS) for r in range(_ROWS)]


def repeated_cells(docs: DataFrame, window: int, text: str) -> np.ndarray:
    """The merged sketch as bits: one for each cell counted twice or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, words in word_blocks(batch.column(text), SPACED):
                held += _cells(_anchors(words, window)[2])
                size += len(held[-1]) * _ROWS
                if size > 4_000_000:
                    yield _by_segment(held)
                    held, size = [], 0
        if size:
            yield _by_segment(held)

    # The hints let Spark hand over a segment's parts one batch at a time.
    def merge(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SEGMENT_CELLS, np.uint8)
        for batch in parts:
            for cells in batch.column("cells"):
                cell, n = np.unique(np.frombuffer(cells.as_buffer(), np.uint32), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + np.minimum(n, 2), 2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["segment", "bits"])

    partial = docs.select(text).mapInArrow(count, "segment int, cells binary")
    bits = np.zeros((SEGMENTS, _SEGMENT_CELLS // 8), np.uint8)
    # The driver receives the sketch alone, whose size is fixed.
    for row in partial.groupBy("segment").applyInArrow(merge, "segment int, bits binary").toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _by_segment(held: list[np.ndarray]) -> pa.RecordBatch:
    """Counted cells as one binary value per segment; a cell is listed twice at most."""
    cells, n = np.unique(np.concatenate(held), return_counts=True)
    cells = np.repeat(cells, np.minimum(n, 2))
    bounds = np.searchsorted(cells, np.arange(SEGMENTS + 1) * _SEGMENT_CELLS)
    parts = [(s, (cells[a:b] - s * _SEGMENT_CELLS).astype(np.uint32).tobytes()) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())], ["segment", "cells"])


def repeated_windows(docs: DataFrame, window: int, text: str) -> DataFrame:
    """doc_id and `starts` (first words of the windows that also start earlier) of documents that have any."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, text))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, words in word_blocks(batch.column(text), SPACED):
                starts, anchors, _ = _anchors(words, window)
                chosen = np.ones(len(starts), bool)
                for cell in _cells(anchors):
                    chosen &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                hashes, at = words.sequences(window)
                hashes, at = hashes[chosen], at[chosen]
                of = words.text_of_word()[at]
                yield _first_in_block(hashes, ids[row + of], at - words.first[of])

    spread = docs.where("doc_id is not null").select("doc_id", text)
    found = spread.mapInArrow(candidates, "key long, known boolean, doc_id long, start int")
    # Every block sends a window once, so a very common one makes a row for each block, not for each copy.
    earliest = Window.partitionBy("key", "known").orderBy("doc_id", "start")
    repeated = found.withColumn("nth", F.rank().over(earliest)).where("nth > 1 or known")
    return repeated.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def _first_in_block(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Windows with their first place in the block; the later places are known to repeat, and get keys of their own."""
    order = np.lexsort((starts, ids, hashes))
    hashes, ids, starts = hashes[order], ids[order], starts[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(hashes) else np.zeros(0, np.int64)
    known = (ids != ids[head]) | (starts != starts[head])
    keys = np.where(known, mix(ids.astype(np.uint64) * np.uint64(31) + starts.astype(np.uint64)), hashes)
    columns = [pa.array(keys.view(np.int64)), pa.array(known), pa.array(ids), pa.array(starts.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["key", "known", "doc_id", "start"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, the words left, joined by single spaces."""
    found = repeated_windows(docs, window, text)
    name = free_name(docs, "starts")
    marked = docs.join(found.withColumnRenamed("starts", name), "doc_id", "left")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_removed, kept = [], [], []
        lists = batch.column(name)
        for row, words in word_blocks(batch.column(text), SPACED):
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            for t, first in enumerate(words.first[:-1]):
                if lists[row + t].is_valid:
                    starts = first + lists[row + t].values.to_numpy()
                    starts = starts[starts + window <= words.first[t + 1]]
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
            keep = np.cumsum(edges)[:-1] == 0
            n_words.append(words.counts)
            n_removed.append(words.counts - np.diff(np.append(0, np.cumsum(keep))[words.first]))
            kept += joined(words, keep)
        total, removed = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (n_words, n_removed))
        batch = with_column(with_column(batch, "n_words", pa.array(total)), "n_removed", pa.array(removed))
        return with_column(batch, "kept_text", pa.array(kept, pa.string()))

    return map_batches(marked, cut, {"n_words": T.LongType(), "n_removed": T.LongType(), "kept_text": T.StringType()}).drop(name)


"""Runs: stretches of a text in which the same words come round again and again.

A run has a smallest period q (words q apart are identical) and cannot be
extended by a neighbouring word. Runs are found with a suffix automaton of the
words. Its link tree holds, on the path from each prefix's state to the root,
all suffixes of that prefix. Words are appended one by one, and each append
recolours that path with its own position, so every state knows where its
strings last ended. A link-cut tree keeps equally coloured parts of the path
together; its access operation visits one part after another. If the longest
string of a part has L words and last ended p words ago, with p no more than L,
the last L + p words have period p and hold a square. Squares that begin
alike make one run.

Most texts repeat little. Before any automaton is built, sequences of 1, 2, 4,
... words are compared by hash, and only stretches in which they come back
close enough, and long enough in a row, are looked at; no run can lie elsewhere.

Rows: null and empty texts have no words and no runs. Repeated rows are treated
alike; other columns pass through, and a column named like an output is replaced.
An automaton takes some 500 bytes a word of its stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches, with_column
from mercator.llm.words import SPACED, Words, joined, mix, word_blocks

# A run has this many words, and repeats its period so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's link (-1 for the root, state 0) and longest string, and the state of every prefix."""
    after: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for word in words:
        state = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at >= 0:
            known = after[at][word]
            if length[known] != length[at] + 1:
                copy = len(after)
                after.append(after[known].copy())
                length.append(length[at] + 1)
                link.append(link[known])
                link[known] = copy
                while at >= 0 and after[at].get(word) == known:
                    after[at][word] = copy
                    at = link[at]
                known = copy
            link[state] = known
        prefixes.append(state)
    return link, length, prefixes


class LastEnds:
    """A link-cut tree over the automaton's links: where the strings of each state last ended.

    States of one colour that follow each other towards the root form a splay
    tree, ordered by depth, whose top holds the colour. `above` leads to the
    parent in it, or from its top to the next part of the path.
    """

    def __init__(self, link: list[int]):
        self.above = link.copy()
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.ended = [-1] * len(link)

    def _lift(self, x: int) -> None:
        """Make `x` the top of its splay tree."""
        above, left, right = self.above, self.left, self.right
        while (p := above[x]) >= 0 and (left[p] == x or right[p] == x):
            g = above[p]
            if g >= 0 and left[g] == p:
                turned = (p, x) if left[p] == x else (x, x)
            elif g >= 0 and right[g] == p:
                turned = (p, x) if right[p] == x else (x, x)
            else:
                turned = (x,)
            for y in turned:
                self._rotate(y)

    def _rotate(self, y: int) -> None:
        """Swap `y` with its parent in the splay tree."""
        above, left, right = self.above, self.left, self.right
        p = above[y]
        g = above[p]
        if left[p] == y:
            moved = left[p] = right[y]
            right[y] = p
        else:
            moved = right[p] = left[y]
            left[y] = p
        if moved >= 0:
            above[moved] = p
        if g >= 0 and left[g] == p:
            left[g] = y
        elif g >= 0 and right[g] == p:
            right[g] = y
        else:
            self.ended[y] = self.ended[p]
        above[y], above[p] = g, y

    def append(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from `state`; yields (deepest state, its last end) of each part that had a colour."""
        x, below = state, -1
        while x >= 0:
            self._lift(x)
            ended = self.ended[x]
            if ended >= 0:
                yield x, ended
            if self.right[x] >= 0:
                self.ended[self.right[x]] = ended
            self.right[x] = below
            below, x = x, self.above[x]
        self.ended[below] = position


def runs_of(words: list[int], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of `words`, by start and period."""
    link, length, prefixes = suffix_automaton(words)
    ends, last_ends = {}, LastEnds(link)
    for i, state in enumerate(prefixes):
        for part, ended in last_ends.append(state, i):
            period = i - ended
            if period <= length[part]:
                ends[ended - length[part] + 1, period] = i
    runs = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((s, n, p) for s, n, p in runs if n >= max(least_words, least_repeats * p))


def _stretches(flagged: np.ndarray, least: int) -> np.ndarray:
    """First and last position of at least `least` flagged positions in a row."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flagged.astype(np.int8), [0]])))
    found = edges.reshape(-1, 2)
    return found[found[:, 1] - found[:, 0] >= least] - [0, 1]


def _suspects(words: Words, least_words: int, least_repeats: int) -> list[tuple[int, int]]:
    """First and end word of the stretches that can hold runs, each within one text, in order."""
    n, found = len(words.hashes), []
    text, last = words.text_of_word(), np.repeat(words.first[1:], words.counts)
    hashes, at = words.hashes ^ mix(text.astype(np.uint64)), np.arange(n)
    size = 1  # words in a sequence, and the shortest period looked for; the longest is below twice that
    while len(at):
        order = np.argsort(hashes[at], kind="stable")
        ordered = hashes[at[order]]
        same = np.append(ordered[1:] == ordered[:-1], False)
        apart = np.full(n, n)
        apart[at[order[1:]]] = np.where(same[:-1], np.diff(at[order]), n)
        # In a run, all sequences but the first ones stand a period earlier too.
        least = max(1, (least_repeats - 1) * size - size + 1, least_words - 3 * size + 2 if size > 1 else least_words - 1)
        for a, b in _stretches(apart < 2 * size, least):
            found.append((max(words.first[text[a]], a - 2 * size), min(last[a], b + size + 1)))
        # Only what repeats can be part of a longer repetition.
        repeated = np.zeros(n + size, bool)
        repeated[at[order[same | np.append(False, same[:-1])]]] = True
        at = np.flatnonzero(repeated[:n] & repeated[size:])
        at = at[at + 2 * size <= last[at]]
        longer = np.zeros(n, np.uint64)
        longer[at] = mix(hashes[at] * np.uint64(0xD1342543DE82EF95) + hashes[at + size])
        hashes, size = longer, 2 * size
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_periodic_runs(
    docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS, text: str = "text"
) -> DataFrame:
    """Add `runs` (start, length, period in words) and `collapsed`: the words left, joined by one space.

    Of each run the first period is left. `least_repeats` is 2 or more.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        kept: list[str] = []
        for row, words in word_blocks(batch.column(text), SPACED):
            keep, texts = np.ones(len(words.hashes), bool), words.text_of_word()
            for a, b in _suspects(words, least_words, least_repeats):
                of = texts[a]
                for start, length, period in runs_of(words.hashes[a:b].tolist(), least_words, least_repeats):
                    keep[a + start + period : a + start + length] = False
                    runs[row + of].append({"start": a + start - words.first[of], "length": length, "period": period})
            kept += joined(words, keep)
        batch = with_column(batch, "runs", pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))))
        return with_column(batch, "collapsed", pa.array(kept, pa.string()))

    return map_batches(docs, find, {"runs": RUNS, "collapsed": T.StringType()})

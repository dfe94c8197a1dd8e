"""Quality rules for documents, run as a short-circuit cascade.

Every rule may reject a document. Rules differ in cost (a count of symbols
against a search for repeated windows) and in how much they reject, so both
are measured on a bounded sample first, and the rules then run in order of
rejections per second; a later rule sees only the documents that the earlier
ones kept. The order changes the running time and never the verdict.

Rows: null and empty texts have no words and are rejected as too short.
Repeated rows are judged alike; other columns pass through, and a column named
like an output is replaced.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches, with_column
from mercator.llm.words import SPACED, Alphabet, Words, mix, split, text_blocks

SYMBOLS = "#*$%&|<>"

# Texts on which cost and selectivity of the rules are measured.
SAMPLE_ROWS = 1000

_LINES = Alphabet(np.arange(256) != ord("\n"), SPACED.value)


class Texts:
    """A block of texts with the measures that rules use, each made when first asked for."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def only(self, keep: np.ndarray) -> Texts:
        sizes = np.diff(self.offsets)
        return Texts(self.data[np.repeat(keep, sizes)], np.append(0, np.cumsum(sizes[keep])))

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(chosen))[self.offsets])

    @cached_property
    def words(self) -> Words:
        return split(self.data, self.offsets, SPACED)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count_bytes(SPACED.in_word[self.data] & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count_bytes(_SYMBOL[self.data])

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.count_bytes((self.data >= ord("A")) & (self.data <= ord("Z")))

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each line that holds a word."""
        lines = split(self.data, self.offsets, _LINES)
        in_word = np.append(0, np.cumsum(SPACED.in_word[self.data]))
        wordy = in_word[lines.ends] > in_word[lines.starts]
        return lines.text_of_word()[wordy], lines.hashes[wordy]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        text, hashes = self.lines
        _, first = np.unique(_within(text, hashes), return_index=True)
        return np.bincount(text, minlength=len(self)) - np.bincount(text[first], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside 8-word windows that stand twice or more in the text."""
        hashes, at = self.words.sequences(8)
        _, which, count = np.unique(_within(self.words.text_of_word()[at], hashes), return_inverse=True, return_counts=True)
        at = at[count[which] > 1]
        edges = np.bincount(at, minlength=len(self.words.hashes) + 1) - np.bincount(at + 8, minlength=len(self.words.hashes) + 1)
        covered = np.append(0, np.cumsum(np.cumsum(edges)[:-1] > 0))
        return np.diff(covered[self.words.first])


_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Texts], np.ndarray]


#: Too short to learn from, or mostly the same passage again and again.
BASE_RULES = [
    Rule("too_short", lambda t: t.n_words < 20),
    Rule("repeats_itself", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
]

#: Marks of markup debris, lists without prose, shouting and boilerplate.
STYLE_RULES = [
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("capitals", lambda t: 2 * t.n_capitals > t.word_chars),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)),
    Rule("same_lines", lambda t: 10 * t.n_dup_lines > 3 * np.bincount(t.lines[0], minlength=len(t))),
]


def order_rules(rules: list[Rule], sample: pa.Array) -> list[Rule]:
    """The rules by rejections per second on `sample`, most first; ties keep their order."""
    worth = []
    for rule in rules:
        rejected, began = 0, time.perf_counter()
        for _, data, offsets in text_blocks(sample):
            rejected += int(rule.rejects(Texts(data, offsets)).sum())
        worth.append(rejected / max(time.perf_counter() - began, 1e-9))
    return [rules[i] for i in np.argsort(-np.array(worth), kind="stable")]


def run_cascade(rules: list[Rule], texts: Texts) -> np.ndarray:
    """Indexes of the texts that no rule rejects."""
    left = np.arange(len(texts))
    for rule in rules:
        keep = ~rule.rejects(texts)
        if not keep.all():
            left, texts = left[keep], texts.only(keep)
    return left


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add `kept`: whether a document passes every rule (all rules above unless given)."""
    rules = BASE_RULES + STYLE_RULES if rules is None else rules
    sample = [r[0] for r in docs.select(text).limit(sample_rows).collect()]
    rules = order_rules(rules, pa.array(sample, pa.string()))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = np.zeros(batch.num_rows, bool)
        for row, data, offsets in text_blocks(batch.column(text)):
            kept[row + run_cascade(rules, Texts(data, offsets))] = True
        return with_column(batch, "kept", pa.array(kept))

    return map_batches(docs, judge, {"kept": T.BooleanType()})


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules are made of, for every document."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = {m: np.zeros(batch.num_rows, np.int64) for m in MEASURES}
        for row, data, offsets in text_blocks(batch.column(text)):
            texts = Texts(data, offsets)
            for name, column in values.items():
                column[row : row + len(texts)] = getattr(texts, name)
        for name, column in values.items():
            batch = with_column(batch, name, pa.array(column))
        return batch

    return map_batches(docs, measure, {m: T.LongType() for m in MEASURES})

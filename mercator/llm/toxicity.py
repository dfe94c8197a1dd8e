"""Toxicity scores from two class-conditional word models with a shared backoff.

This takes discounting and backing off from Kneser-Ney smoothing, but is not a
full Kneser-Ney model: words have no other words as context, since the few
labelled texts hold most word pairs only once, and the discount is not constant.

One model is counted from documents labelled toxic, one from ordinary ones.
The class is the history a word is predicted from, and a word counts once for
each document that uses it, so a passage repeated in one text weighs no more
than a single use. Kneser-Ney smoothing takes a discount off every count and
gives that mass to a backoff distribution which both classes share. Here the
discount is a number of standard errors of the count expected from the shared
distribution: a rare expression, or a common word that happens to be somewhat
more frequent in one class, falls back to the shared count entirely and says
nothing. A text's evidence is the difference of its log-likelihoods under the
two models, per word.

Counts come from all labelled rows and are kept for every word, as a table that
grows with the corpus. The `FREQUENT_WORDS` words used by most documents are
sent to every executor and summed there. The others are joined to the distinct
words of each text; since none of them is frequent, no task gets many of one.

Evidence is turned into a probability by a logistic fit on some
`CALIBRATION_ROWS` labelled documents, drawn from each class by a hash of their
ids, weighted by the size of the class, and scored without their own counts.

Rows: null and empty texts get the score of a text without evidence. Labels
that are null or of no document are not used. Repeated rows count as often as
they occur. If a class has no documents, nothing tells toxic from ordinary
texts, and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches, with_column
from mercator.llm.stored import stored
from mercator.llm.words import ALPHANUMERIC_LOWER, Words, word_blocks

# Words whose evidence is sent to every executor.
FREQUENT_WORDS = 1 << 20
# Words of documents that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 21
# Standard errors taken off the part of a count that the shared backoff doesn't explain.
DISCOUNT = 4.0
CALIBRATION_ROWS = 4000


def word_evidence(documents: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log ratio of each word's probabilities, toxic over ordinary.

    `documents` holds the documents using a word, in row 0 ordinary ones and in row 1 toxic ones;
    `sizes` holds the sums of both rows over all words.
    """
    shared = documents.sum(axis=0)
    logs = []
    for count, size in zip(documents, sizes):
        backoff = shared * (size / max(1, sizes.sum()))
        excess = count - backoff
        kept = np.sign(excess) * np.maximum(np.abs(excess) - DISCOUNT * np.sqrt(backoff + 1), 0)
        logs.append(np.log((backoff + kept + 0.5) / (backoff + 0.5)))
    return logs[1] - logs[0]


@dataclass(frozen=True)
class WordEvidence:
    """Evidence of the frequent words, in order of their hashes, and a table (word, evidence) of others that have any."""

    words: np.ndarray
    evidence: np.ndarray
    others: DataFrame | None


@dataclass(frozen=True)
class ToxicityModel:
    """What words say, and the logistic weights of a text's evidence and a constant; None if a class was missing."""

    words: WordEvidence | None
    weights: np.ndarray | None


def _distinct_words(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of uses of the distinct words of each text."""
    text = block.text_of_word()
    order = np.lexsort((block.hashes, text))
    text, hashes = text[order], block.hashes[order]
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(hashes) != 0))[: len(text)])
    return text[first], hashes[first].view(np.int64), np.diff(np.append(first, len(text)))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, classes, held = [], [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        distinct, at = np.unique(np.concatenate(words), return_inverse=True)
        toxic = np.bincount(at, np.concatenate(classes), len(distinct)).astype(np.int64)
        columns = [distinct, np.bincount(at, minlength=len(distinct)) - toxic, toxic]
        for start in range(0, len(distinct), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[start : start + 100_000]) for c in columns], ["word", "ordinary", "toxic"])

    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for row, block in word_blocks(batch.column("text"), ALPHANUMERIC_LOWER):
            text, hashes, _ = _distinct_words(block)
            words.append(hashes)
            classes.append(toxic[row + text])
            held += len(hashes)
            if held >= COUNTED_WORDS:
                yield from counted()
                words, classes, held = [], [], 0
    yield from counted()


def count_documents(labelled: DataFrame) -> DataFrame:
    """Documents by class (ordinary, toxic) of every word, over all rows of `labelled` (text, toxic 0 or 1)."""
    partial = labelled.mapInArrow(_count_documents, "word long, ordinary long, toxic long")
    return partial.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _weigh_words(counts: DataFrame) -> DataFrame:
    """word, n (documents) and its evidence: for new texts, and for ordinary and toxic texts that were counted."""
    total = counts.agg(F.sum("ordinary"), F.sum("toxic")).first()
    sizes = np.array([n or 0 for n in total])

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        documents = np.stack([batch.column(c).to_numpy() for c in ("ordinary", "toxic")])
        columns = [documents.sum(axis=0), word_evidence(documents, sizes)]
        for c in (0, 1):
            unseen = documents.copy()
            unseen[c] = np.maximum(unseen[c] - 1, 0)
            columns.append(word_evidence(unseen, sizes))
        return pa.RecordBatch.from_arrays([batch.column("word"), *map(pa.array, columns)], ["word", "n", "new", "seen0", "seen1"])

    double = T.DoubleType()
    return map_batches(counts, weigh, {"word": T.LongType(), "n": T.LongType(), "new": double, "seen0": double, "seen1": double}, keep=False)


def _by_frequency(table: DataFrame) -> dict[str, WordEvidence]:
    """The evidence in each column of `table`, with the frequent words apart."""
    n, least = table.count(), 0
    if n > FREQUENT_WORDS:
        least = table.approxQuantile("n", [1 - FREQUENT_WORDS / n], FREQUENT_WORDS / n / 10)[0]
    # Some FREQUENT_WORDS rows at most.
    frequent = table.where(F.col("n") > least).toArrow().sort_by("word")
    found = {}
    for column in ("new", "seen0", "seen1"):
        others = table.where((F.col("n") <= least) & (F.col(column) != 0)).select("word", F.col(column).alias("evidence"))
        some = n > FREQUENT_WORDS and not others.isEmpty()
        found[column] = WordEvidence(frequent["word"].to_numpy(), frequent[column].to_numpy(), others if some else None)
    return found


def _places(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the ordered `words`, and whether it does."""
    at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
    return at, words[at] == hashes if len(words) else np.zeros(len(hashes), bool)


def add_evidence(docs: DataFrame, known: WordEvidence, text: str = "text", name: str = "evidence") -> DataFrame:
    """Add each text's evidence per hundred words."""
    shared = docs.sparkSession.sparkContext.broadcast((known.words, known.evidence))

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        (words, evidence), out = shared.value, np.zeros(batch.num_rows)
        for row, block in word_blocks(batch.column(text), ALPHANUMERIC_LOWER):
            of, hashes, uses = _distinct_words(block)
            at, held = _places(words, hashes)
            sums = np.bincount(of[held], evidence[at[held]] * uses[held], len(block.counts))
            out[row : row + len(block.counts)] = 100 * sums / np.maximum(block.counts, 1)
        return with_column(batch, name, pa.array(out))

    def rest(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        for row, block in word_blocks(batch.column("text"), ALPHANUMERIC_LOWER):
            of, hashes, uses = _distinct_words(block)
            new = ~_places(shared.value[0], hashes)[1]
            for column, values in zip(columns, (row + of, hashes, 100 * uses / block.counts[of])):
                column.append(values[new])
        rows, hashes, share = map(np.concatenate, columns)
        return pa.RecordBatch.from_arrays([batch.column("_text").take(pa.array(rows)), pa.array(hashes), pa.array(share)], ["_text", "word", "share"])

    found = map_batches(docs, add, {name: T.DoubleType()})
    if known.others is None:
        return found
    # Equal texts have equal evidence, so a digest of the text stands for its rows.
    digest = F.md5(F.col(text))
    texts = docs.select(digest.alias("_text"), F.col(text).alias("text"))
    each = map_batches(texts, rest, {"_text": T.StringType(), "word": T.LongType(), "share": T.DoubleType()}, keep=False)
    each = each.join(known.others, "word").dropDuplicates(["_text", "word"])
    more = stored(each.groupBy("_text").agg(F.sum(F.col("share") * F.col("evidence")).alias("_more")), "evidence")
    joined = found.withColumn("_text", digest).join(more, "_text", "left")
    return joined.withColumn(name, F.col(name) + F.coalesce("_more", F.lit(0.0))).drop("_text", "_more")


def _fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Weights by Newton steps, lightly held towards zero; each case stands for so many `rows`."""
    w = np.zeros(x.shape[1])
    held = np.diag([1e-3] * x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (rows * p * (1 - p))[:, None]) + held, x.T @ (rows * (y - p)) - held @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _calibrate(docs: DataFrame, present: DataFrame, sizes: dict[int, int], words: dict[str, WordEvidence]) -> np.ndarray:
    """Logistic weights from documents drawn within each class of `present` (doc_id, toxic)."""
    x, y, rows = [], [], []
    for c, size in sizes.items():
        share = min(1.0, CALIBRATION_ROWS / 2 / size)
        drawn = present.where((F.col("toxic") == c) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < max(1, int(share * (1 << 30)))))
        texts = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id").distinct()), "doc_id")
        # Repeated texts make one row, so few rows reach the driver.
        found = add_evidence(texts, words[f"seen{c}"]).groupBy("evidence").count().toArrow()
        count = found["count"].to_numpy()
        x.append(found["evidence"].to_numpy())
        y.append(np.full(len(count), c))
        rows.append(count * (size / max(1, count.sum())))
    x, rows = np.concatenate(x), np.concatenate(rows)
    return _fit_logistic(np.stack([x, np.ones(len(x))], axis=1), np.concatenate(y), rows * min(1, CALIBRATION_ROWS / rows.sum()))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents (doc_id, text) that `labels` (doc_id, toxic) covers."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    present = stored(docs.select("doc_id").join(known, "doc_id"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in present.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(None, None)
    labelled = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id").select("text", "toxic")
    counts = stored(count_documents(labelled), "word_counts")
    words = _by_frequency(stored(_weigh_words(counts), "word_evidence"))
    return ToxicityModel(words["new"], _calibrate(docs, present, sizes, words))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `score`, the probability from 0 to 1 that a text is toxic."""
    if model.words is None:
        return docs.drop("score").withColumn("score", F.lit(0.0))
    slope, constant = map(float, model.weights)
    found = add_evidence(docs.drop("score"), model.words, text, "score")
    return found.withColumn("score", 1 / (1 + F.exp(-(F.col("score") * slope + constant))))

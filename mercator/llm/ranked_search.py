"""The best documents for each of many texts, by a term-partitioned index.

Every term has one owner, and the owners are stages that follow each other. An
item, a text to search for, visits them in a bundle with the others and carries
an accumulator for each document that can still be among its best. A stage is a
cogroup: the owner's postings meet the bundle, and each term's contribution is
added. Scores are integers, so the order of additions doesn't matter. The best
are selected after the last owner.

Owners are ordered from rare to frequent terms. After a stage, a document is
dropped if even the largest contributions of all later terms can't lift it to
the score that enough others have reached already; once that holds for any
document without an accumulator, no new ones are opened. So the terms that most
documents hold only add to a few accumulators, and no result is lost.

Postings and accumulators are cut into shards of neighbouring documents, so a
term in every document is spread over all tasks. Items are taken in bundles
with `BUNDLE_TERMS` distinct terms an item in all, the size of what every task
receives. Each bundle searches all documents.

A term is a run of letters and digits (any non-ASCII character counts), A-Z in
lower case. With N documents that have terms, L terms in them, n in this one,
df documents that hold the term and tf uses of it here, a use in the item adds
    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8m)),
    m = 25 + (75 n N div L).

Rows: null and empty texts have no terms. An item without terms, or whose terms
no document has, gets no row. Items that share an id count as one, repeated
rows of them once. Each row of documents is ranked for itself; one without
doc_id comes after those of the same score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches
from mercator.llm.stored import stored
from mercator.llm.words import ALPHANUMERIC_LOWER, word_blocks

BEST = 10
OWNERS = 4
BUNDLE_TERMS = 1 << 20
# Text that one shard of the index covers.
SHARD_BYTES = 8 << 20

# No contribution exceeds a term's weight times this.
_MOST = 10**6
_POSTINGS = "shard long, term int, held long, total long, doc_ids array<{0}>, places binary, uses binary"
_CARRIED = "shard long, doc_ids array<{0}>, lengths binary, items binary, places binary, scores binary, reached array<long>"
_CARRIED_NAMES = ["shard", "doc_ids", "lengths", "items", "places", "scores", "reached"]


@dataclass(frozen=True)
class Bundle:
    """Terms of some items: item i uses `terms[first[i]:first[i + 1]]`, places in `vocabulary`, so many times."""

    item_ids: pa.Array
    first: np.ndarray
    terms: np.ndarray
    uses: np.ndarray
    vocabulary: np.ndarray


@dataclass(frozen=True)
class Stage:
    """What an owner must know: the terms' `weights`, and by item the most that it and all later owners, and later
    owners alone, can add, and the score that enough documents have reached; also how many have terms, and their total."""

    weights: np.ndarray
    most: np.ndarray
    most_later: np.ndarray
    reached: np.ndarray
    documents: int
    total: int


def item_terms(items: DataFrame, text: str = "text") -> DataFrame:
    """item_id, term (a hash) and uses, for each distinct term of each item."""

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, words in word_blocks(batch.column(text), ALPHANUMERIC_LOWER):
            rows.append(row + words.text_of_word())
            terms.append(words.hashes.view(np.int64))
        return pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(terms))], ["item_id", "term"])

    texts = items.select("item_id", text).where("item_id is not null").distinct()
    found = map_batches(texts, split, {"item_id": items.schema["item_id"].dataType, "term": T.LongType()}, keep=False)
    return found.groupBy("item_id", "term").agg(F.count("*").alias("uses"))


def _bundle(terms: DataFrame) -> Bundle:
    """`terms` holds BUNDLE_TERMS rows or so."""
    found = terms.toArrow().combine_chunks().sort_by("item_id")
    item = found["item_id"].combine_chunks()
    item_ids = item.unique()
    vocabulary, at = np.unique(found["term"].to_numpy().view(np.uint64), return_inverse=True)
    which = pc.index_in(item, item_ids).to_numpy()
    return Bundle(item_ids, np.searchsorted(which, np.arange(len(item_ids) + 1)), at, found["uses"].to_numpy(), vocabulary)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values, each holding the numbers up to the next end."""
    buffers = [None, pa.py_buffer(np.append(0, ends) * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).cast(pa.binary())


def index_documents(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> DataFrame:
    """Postings of the terms in `vocabulary`, by shard.

    A row with a term names the places, in the shard, of the `held` documents that use it. One row for each shard
    has term -1, the documents by doc_id and their lengths (as `uses`), how many have terms, and their `total`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n, shard = [], 0, 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, words in word_blocks(batch.column(text), ALPHANUMERIC_LOWER):
                at = np.minimum(np.searchsorted(shared.value, words.hashes), len(shared.value) - 1)
                known = shared.value[at] == words.hashes
                pair, uses = np.unique((words.text_of_word()[known] + n) << 32 | at[known], return_counts=True)
                held.append((batch.column("doc_id").slice(row, len(words.counts)), words.counts, pair, uses))
                size, n = size + len(words.data), n + len(words.counts)
                if size >= SHARD_BYTES:
                    yield _shard(held, shard)
                    held, size, n, shard = [], 0, 0, shard + 1
        if held:
            yield _shard(held, shard)

    return docs.select("doc_id", text).mapInArrow(index, _POSTINGS.format(docs.schema["doc_id"].dataType.simpleString()))


def _shard(held: list[tuple], shard: int) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([h[0] for h in held])
    lengths, pair, uses = (np.concatenate([h[i] for h in held]) for i in (1, 2, 3))
    # Places follow the ids, so that equal scores are in order.
    order = pc.sort_indices(doc_ids).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    term, places = pair & 0xFFFFFFFF, place[pair >> 32]
    by_term = np.lexsort((places, term))
    term, places, uses = term[by_term], places[by_term], uses[by_term]
    ends = np.append(np.flatnonzero(np.diff(term)) + 1, len(term)) if len(term) else np.zeros(0, np.int64)
    rows = len(ends) + 1
    lists = pa.ListArray.from_arrays(pa.array([0, *[len(order)] * rows], pa.int32()), doc_ids.take(pa.array(order)))
    columns = [
        pa.array(np.full(rows, shard)),
        pa.array(np.append(-1, term[ends - 1]).astype(np.int32)),
        pa.array(np.append(np.count_nonzero(lengths), np.diff(ends, prepend=0))),
        pa.array(np.append(lengths.sum(), np.zeros(len(ends), np.int64))),
        lists,
        _cut(places.astype(np.int32), np.append(0, ends)),
        _cut(np.append(lengths[order], uses).astype(np.int32), np.append(0, ends) + len(order)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "held", "total", "doc_ids", "places", "uses"])


def _visit(bundle: Bundle, stage: Stage, best: int, postings: pa.Table, carried: pa.Table) -> pa.Table:
    """One shard's accumulators (items, places and scores side by side, by item) after the terms of one owner."""
    kinds = {"lengths": np.int32, "items": np.int32, "places": np.int32, "scores": np.int64}
    lengths, items, places, scores = (np.frombuffer(carried[c][0].as_py(), kind) for c, kind in kinds.items())
    m = 25 + 75 * lengths.astype(np.int64) * stage.documents // max(1, stage.total)
    added = {}
    for term, at, uses in zip(*(postings[c].to_pylist() for c in ("term", "places", "uses"))):
        at, uses = np.frombuffer(at, np.int32), np.frombuffer(uses, np.int32).astype(np.int64)
        added[term] = at, stage.weights[term] * (10**9 * uses // (1000 * uses + 8 * m[at]))
    bounds = np.searchsorted(items, np.arange(len(bundle.item_ids) + 1)).tolist()
    out, reached, sums = [], stage.reached.copy(), np.empty(len(lengths), np.int64)
    for item, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        closed = stage.most[item] < stage.reached[item]
        if closed and begin == end:
            continue
        own = slice(bundle.first[item], bundle.first[item + 1])
        known = places[begin:end]
        sums[:] = 0
        sums[known] = scores[begin:end]
        for term, uses in zip(bundle.terms[own].tolist(), bundle.uses[own].tolist()):
            if term in added:
                at, score = added[term]
                sums[at] += uses * score
        at = known if closed else np.flatnonzero(sums).astype(np.int32)
        score = sums[at]
        if len(at) >= best:
            reached[item] = max(reached[item], np.partition(score, -best)[-best])
        hopeful = score + stage.most_later[item] >= reached[item]
        out.append((np.full(np.count_nonzero(hopeful), item, np.int32), at[hopeful], score[hopeful]))
    columns = zip(*out) if out else ([np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)])
    values = [pa.array([np.concatenate(c).tobytes()], pa.binary()) for c in columns]
    return pa.table([carried["shard"], carried["doc_ids"], carried["lengths"], *values, pa.array([reached])], names=_CARRIED_NAMES)


def _search(docs: DataFrame, bundle: Bundle, item_type: str, best: int, text: str) -> DataFrame:
    """item_id, doc_id and score of the best documents of each shard that can be among the best of all."""
    spark, doc_id = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    postings = stored(index_documents(docs, bundle.vocabulary, text), "postings")
    documents, total = (n or 0 for n in postings.where("term = -1").agg(F.sum("held"), F.sum("total")).first())
    # One row for each term of the bundle at most.
    found = postings.where("term >= 0").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(len(bundle.vocabulary), np.int64)
    held[found["term"].to_numpy()] = found["held"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) if df else 0 for df in held.tolist()])
    # Rare terms come first, and each owner has about as many postings.
    order = np.argsort(held, kind="stable")
    owner = np.empty(len(held), np.int64)
    owner[order] = np.minimum((np.cumsum(held[order]) - held[order]) * OWNERS // max(1, held.sum()), OWNERS - 1)
    most = np.zeros((OWNERS, len(bundle.item_ids)), np.int64)
    np.add.at(most, (owner[bundle.terms], np.repeat(np.arange(len(bundle.item_ids)), np.diff(bundle.first))), bundle.uses * weights[bundle.terms] * _MOST)

    empty = F.lit(b"")
    carried = postings.where("term = -1").select(F.col("shard").alias("shard"), "doc_ids", F.col("uses").alias("lengths"), empty.alias("items"), empty.alias("places"), empty.alias("scores"))
    reached = np.zeros(len(bundle.item_ids), np.int64)
    shared = spark.sparkContext.broadcast(bundle)
    for k in range(OWNERS):
        stage = spark.sparkContext.broadcast(Stage(weights, most[k:].sum(axis=0), most[k + 1 :].sum(axis=0), reached, documents, total))
        own = spark.createDataFrame(pa.table({"term": pa.array(np.flatnonzero((owner == k) & (weights > 0)), pa.int32())}))
        mine = postings.select("shard", "term", "places", "uses").join(F.broadcast(own), "term", "left_semi")
        carried = stored(_visited(mine, carried, shared, stage, best, _CARRIED.format(doc_id)), "accumulators")
        highest = carried.select(F.posexplode("reached")).groupBy("pos").agg(F.max("col").alias("reached")).toArrow()
        reached = reached.copy()
        reached[highest["pos"].to_numpy()] = highest["reached"].to_numpy()
    last = spark.sparkContext.broadcast(reached)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                items, places, scores = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in (("items", np.int32), ("places", np.int32), ("scores", np.int64)))
                order = np.lexsort((places, -scores, items))
                items, places, scores = items[order], places[order], scores[order]
                nth = np.arange(len(items)) - np.searchsorted(items, items)
                good = (nth < best) & (scores >= last.value[items])
                doc_ids = batch.column("doc_ids")[row].values.take(pa.array(places[good]))
                yield pa.RecordBatch.from_arrays([shared.value.item_ids.take(pa.array(items[good])), doc_ids, pa.array(scores[good])], ["item_id", "doc_id", "score"])

    return carried.select("doc_ids", "items", "places", "scores").mapInArrow(select, f"item_id {item_type}, doc_id {doc_id}, score long")


def _visited(postings: DataFrame, carried: DataFrame, bundle, stage, best: int, schema: str) -> DataFrame:
    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        return _visit(bundle.value, stage.value, best, left, right)

    return postings.groupBy("shard").cogroup(carried.groupBy("shard")).applyInArrow(visit, schema)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, text: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `best` documents for each item (item_id, text)."""
    terms = stored(item_terms(items, text), "item_terms")
    bundles = max(1, -(-terms.count() // BUNDLE_TERMS))
    item_type, doc_type = (t.dataType.simpleString() for t in (items.schema["item_id"], docs.schema["doc_id"]))
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id {doc_type}, score long")
    for k in range(bundles):
        bundle = _bundle(terms.where(F.pmod(F.xxhash64("item_id"), F.lit(bundles)) == k))
        if len(bundle.item_ids):
            found = found.union(_search(docs, bundle, item_type, best, text))
    highest = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")

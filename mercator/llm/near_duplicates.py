"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. The join grows random trees: at a
node, some coordinates of the documents' MinHash signatures are chosen, the
same for all documents there, and each document goes on to the child named by
its own minimum at that coordinate. With 1/similarity children a document on
average, a pair at the similarity sought keeps meeting at about one node per
level, while unlike documents part. Small nodes are compared exhaustively.
Trees are repeated until a pair just similar enough meets in one of them with
probability `recall`; every link is confirmed on the full sets.

A large group of like documents never parts, however deep the tree. So each
document is first compared with one other, the smallest id it met, which joins
most of such a group, and then those left over with one member of the oldest
component at each of their nodes. From there on only documents of different
components are compared. Large nodes that still hold several are branched
further. What is left at the greatest depth are mostly documents nearly, but
not quite, like a large group; there only pairs that share one of the rarest
shingles of each early enough to be similar are compared, which loses none. No
node is capped or sampled.

Rows: documents without words (null or empty text) have an empty set and no
links. Documents with equal sets are linked. Rows that share a doc_id count as
one document; a row without doc_id is kept and never linked. Columns other than
doc_id and text are not used.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches
from mercator.llm.components import connect
from mercator.llm.stored import stored
from mercator.llm.words import SPACED_LOWER, mix, word_blocks

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
RECALL = 0.999

# Coordinates of a signature, in 16 bits each.
COORDINATES = 128
# A node of up to this many documents is compared exhaustively.
SMALL_NODE = 16
FIRST_DEPTH, DEEPER, GREATEST_DEPTH = 4, 6, 10

_ODD = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def trees_needed(similarity: float, depth: int, recall: float) -> int:
    """Trees for a pair of this similarity to meet at `depth` in one of them."""
    extra, missed = 1 / similarity - 1, 0.0
    for _ in range(depth):
        apart = 1 - similarity * (1 - missed)
        missed = apart * (1 - extra + extra * apart)
    return max(1, math.ceil(math.log(1 - recall) / math.log(missed)))


def _shingle_sets(texts: pa.Array, size: int):
    """Per block of texts: first row, all distinct shingles, and where each text's begin."""
    for row, words in word_blocks(texts, SPACED_LOWER):
        hashes, at = words.sequences(size)
        text = words.text_of_word()[at]
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        whole = [mix(words.hashes[words.first[t] : words.first[t + 1]].cumsum(dtype=np.uint64) * np.uint64(3)).sum(dtype=np.uint64) for t in short]
        text, hashes = np.append(text, short), np.append(hashes, np.array(whole, np.uint64))
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.append(True, (np.diff(text) != 0) | (np.diff(hashes) != 0))[: len(text)]
        text, hashes = text[new], hashes[new]
        yield row, hashes, np.searchsorted(text, np.arange(len(words.counts) + 1))


def _signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures (texts x coordinates); an empty set's is zero."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint16)
    full = np.flatnonzero(np.diff(first))
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(COORDINATES if len(full) else 0):
        value = (low ^ _ODD[COORDINATES + k]) * _ODD[k] + high
        out[full, k] = (mix(np.minimum.reduceat(value, first[:-1][full]).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
    return out


def summarise_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set, and its signature."""

    def summarise(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, keys, signatures = [], [], []
        for _, hashes, first in _shingle_sets(batch.column("text"), shingle_words):
            n.append(np.diff(first))
            other = mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            sums = [np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64))[first] for h in (hashes, other)]
            keys.append(np.stack([np.diff(s) for s in sums], axis=1))
            signatures += [s.tobytes() for s in _signatures(hashes, first)]
        keys = np.concatenate(keys or [np.zeros((0, 2), np.uint64)]).view(np.int64)
        columns = [pa.array(np.concatenate(n or [np.zeros(0, np.int64)])), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(signatures, pa.binary())]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "key1", "key2", "signature"])

    return map_batches(
        docs.select("doc_id", "text"),
        summarise,
        {"doc_id": docs.schema["doc_id"].dataType, "n_shingles": T.LongType(), "key1": T.LongType(), "key2": T.LongType(), "signature": T.BinaryType()},
        keep=False,
    )


def at_roots(documents: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Each document at the root (node) of every tree; there are enough for pairs that are branched to the greatest depth."""
    trees = trees_needed(similarity, GREATEST_DEPTH, recall)
    return documents.withColumn("node", F.explode(F.array(*(F.lit(k).cast("long") for k in range(trees)))))


def branch(nodes: DataFrame, levels: int, similarity: float) -> DataFrame:
    """Children, `levels` further down, of the nodes (node, id, signature) that documents are at."""
    extra = np.uint64(int((1 / similarity - 1) * 2**32))

    def grow(batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, COORDINATES)
        node, row = batch.column("node").to_numpy().view(np.uint64), np.arange(batch.num_rows)
        for _ in range(levels):
            chosen = mix(node + np.uint64(0x632BE59BD9B4E019))
            second = (chosen >> np.uint64(32)) < extra
            node, row = np.append(node, node[second]), np.append(row, row[second])
            chosen = np.append(chosen, mix(chosen[second]))
            coordinate = (chosen % np.uint64(COORDINATES)).astype(np.int64)
            node = mix(node ^ mix(coordinate.astype(np.uint64) << np.uint64(16) | signatures[row, coordinate].astype(np.uint64)))
        # Both ways down may have led to the same child.
        order = np.lexsort((node, row))
        node, row = node[order], row[order]
        new = np.append(True, (np.diff(row) != 0) | (np.diff(node) != 0))[: len(row)]
        return pa.RecordBatch.from_arrays([pa.array(node[new].view(np.int64)), batch.column("id").take(pa.array(row[new]))], ["node", "id"])

    return map_batches(nodes.select("node", "id", "signature"), grow, {"node": T.LongType(), "id": T.LongType()}, keep=False)


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """id and all shingles of the documents whose id is in `wanted` (id)."""

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, sizes = [np.zeros(0, np.int64)], [0]
        for _, hashes, first in _shingle_sets(batch.column("text"), shingle_words):
            flat.append(hashes.view(np.int64))
            sizes += np.diff(first).tolist()
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(flat)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["id", "shingles"])

    texts = docs.select("doc_id", "text").join(wanted.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left_semi")
    return map_batches(texts, sets, {"id": T.LongType(), "shingles": T.ArrayType(T.LongType())}, keep=False).dropDuplicates(["id"])


def join_components(labels: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """`labels` (id, component) after linking those of `pairs` (a, b, ca, cb) whose full sets are similar enough."""
    one, other = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)
    linked = pairs.hint("merge").join(one, "a").hint("merge").join(other, "b").where(similar)
    return relabel(labels, linked.select(F.col("ca").alias("a"), F.col("cb").alias("b")))


def relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """`labels` with the components that `links` (a, b) connects made one."""
    links = stored(links.distinct(), "links")
    if links.isEmpty():
        return labels
    joined = connect(links).withColumnRenamed("id", "component")
    new = labels.join(joined, "component", "left").select("id", F.coalesce("least", "component").alias("component"))
    return stored(new, "components")


def _mixed(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents at nodes that hold several components, with the node's size and a member of its oldest one."""
    placed = nodes.join(labels, "id")
    member = F.struct("component", F.xxhash64("node", "id").alias("order"), "id")
    sizes = placed.groupBy("node").agg(F.count("*").alias("n"), F.min(member).alias("old"), F.max("component").alias("newest"))
    sizes = sizes.where("old.component != newest").drop("newest")
    return stored(placed.join(sizes, "node"), "nodes")


def _with_old(mixed: DataFrame) -> DataFrame:
    """Each document with the old member of its nodes, unless both are of one component."""
    apart = mixed.where("component != old.component")
    return apart.select(F.col("old.id").alias("a"), F.col("id").alias("b"), F.col("old.component").alias("ca"), F.col("component").alias("cb"))


def _sharing_rare(large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, ca, cb) across components, among documents at `large` nodes, that can be similar enough.

    With each set in one order, rarest shingles first, the first shingle that two sets share bounds what they
    can share from there on. Only documents outside their node's oldest component look for others.
    """
    apart = F.max(F.col("component") != F.col("old.component")).alias("apart")
    each = sets.join(large.groupBy("id", "component").agg(apart), "id")
    each = stored(each.select("id", "component", "apart", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "rare")
    held = each.groupBy("shingle").agg(F.count("*").alias("held"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("held", "shingle"))
    ranked = each.join(held, "shingle").withColumn("left", F.col("n") - rank + 1)
    early = ranked.where(f"held > 1 and 100 * left >= {percent} * n")
    a = early.where("apart").select("shingle", F.col("id").alias("a"), F.col("component").alias("ca"), F.col("n").alias("na"), F.col("left").alias("la"))
    b = early.select("shingle", F.col("id").alias("b"), F.col("component").alias("cb"), F.col("n").alias("nb"), F.col("left").alias("lb"))
    enough = F.expr(f"{100 + percent} * least(la, lb) >= {percent} * (na + nb)")
    return a.join(b, (a["shingle"] == b["shingle"]) & (F.col("ca") != F.col("cb")) & enough).select("a", "b", "ca", "cb").distinct()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, recall: float = RECALL
) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id linked to it, over any number of links) of every row."""
    similarity, same = percent / 100, ["key1", "key2", "n_shingles"]
    summaries = stored(summarise_sets(docs, shingle_words), "sets")
    named = summaries.where("n_shingles > 0 and doc_id is not null")
    least = stored(named.groupBy(*same).agg(F.min("doc_id").alias("id")), "representatives")
    # One document stands for all that have the same set.
    chosen = named.join(least, same).where("doc_id = id").select("id", "signature").dropDuplicates(["id"])
    chosen = stored(chosen, "signatures")
    nodes = branch(at_roots(chosen, similarity, recall), FIRST_DEPTH, similarity)

    labels = chosen.select("id", F.col("id").alias("component"))
    # A doc_id given to several texts joins their sets.
    reused = named.join(least, same).where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    reused = reused.join(chosen.select(F.col("id").alias("b")), "b", "left_semi")
    if not reused.isEmpty():
        labels = relabel(labels, reused)

    mixed = _mixed(stored(nodes, "paths"), labels)
    sets = stored(full_sets(docs, mixed.select("id").distinct(), shingle_words), "shingles")
    first = _with_old(mixed).groupBy("b").agg(F.min(F.struct("a", "ca", "cb")).alias("other")).select("other.*", "b")
    labels = join_components(labels, first, sets, percent)
    depth = FIRST_DEPTH
    while True:
        mixed = _mixed(mixed.select("node", "id"), labels)
        if mixed.isEmpty():
            break
        joined = join_components(labels, _with_old(mixed).dropDuplicates(["a", "b"]), sets, percent)
        if joined is not labels:
            labels, mixed = joined, _mixed(mixed.select("node", "id"), joined)
        small, large = mixed.where(F.col("n") <= SMALL_NODE), mixed.where(F.col("n") > SMALL_NODE)
        a, b = (small.select("node", F.col("id").alias(c), F.col("component").alias(f"c{c}")) for c in "ab")
        pairs = a.join(b, "node").where("a < b and ca != cb").drop("node").distinct()
        if depth >= GREATEST_DEPTH:
            pairs = pairs.unionByName(_sharing_rare(large, sets, percent))
        labels = join_components(labels, pairs, sets, percent)
        if depth >= GREATEST_DEPTH or large.isEmpty():
            break
        mixed = stored(branch(large.select("node", "id").join(chosen, "id"), DEEPER, similarity), "paths")
        depth += DEEPER
    by_set = least.join(labels, "id").drop("id")
    found = summaries.select("doc_id", *same).join(by_set, same, "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents, in their own columns, with one of each group of near duplicates."""
    found = find_near_duplicates(docs, shingle_words, percent)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)

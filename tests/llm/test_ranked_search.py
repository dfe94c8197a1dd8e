"""Ranked search against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from mercator.llm import ranked_search

WORDS = ["the", "a", "of", *(f"w{i}" for i in range(40)), *(f"r{i}é" for i in range(200))]


def _terms(text):
    lower = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))


def _brute_force(docs, items, best):
    docs = [(doc_id, _terms(text)) for doc_id, text in docs]
    documents, total = sum(1 for _, d in docs if d), sum(sum(d.values()) for _, d in docs)
    merged = {}
    for item_id, text in set(items):
        merged[item_id] = merged.get(item_id, Counter()) + _terms(text)
    rows = []
    for item_id, terms in merged.items():
        scores = []
        for doc_id, held in docs:
            m, score = 25 + 75 * sum(held.values()) * documents // max(1, total), 0
            for term, uses in terms.items():
                if tf := held[term]:
                    df = sum(1 for _, d in docs if d[term])
                    score += uses * math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            scores.append((-score, math.inf if doc_id is None else doc_id))
        top = [(i, s) for s, i in sorted(scores)[:best] if s < 0]
        rows += [(item_id, rank, None if i == math.inf else i, -s) for rank, (i, s) in enumerate(top, 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, weights=[90] * 3 + [8] * 40 + [1] * 200, k=rng.randrange(60))) for _ in range(300)]
    docs = [*((i, t) for i, t in enumerate(texts)), (7, texts[3]), (400, None), (401, " ?!"), (402, "The " * 3000), (None, texts[5])]
    items = [(f"i{k}", t.upper()) for k, t in enumerate(texts[::20])] + [("i1", "w1 w1 more"), ("i1", "w1 w1 more"), ("none", None), ("new", "unseen")]
    return docs, items


@pytest.mark.parametrize("bundle_terms", [ranked_search.BUNDLE_TERMS, 60])
def test_best_documents_equal_brute_force(spark, monkeypatch, tables, bundle_terms):
    monkeypatch.setattr(ranked_search, "BUNDLE_TERMS", bundle_terms)
    monkeypatch.setattr(ranked_search, "OWNERS", 3)
    docs, items = tables
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, term int").repartition(6)
    found = ranked_search.rank_documents(frame, spark.createDataFrame(items, "item_id string, text string"), best=5)
    assert sorted(map(tuple, found.collect()), key=str) == _brute_force(docs, items, 5)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert ranked_search.rank_documents(docs.limit(0), items).collect() == []
    assert ranked_search.rank_documents(docs, items.limit(0)).collect() == []

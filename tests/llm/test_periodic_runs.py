"""Periodic runs against brute force, on small rows made up for the tests."""

import random
import re

from mercator.llm.periodic_runs import find_periodic_runs, runs_of
from mercator.llm.queries import periodic_run_digests


def _brute_force(words, least_words, least_repeats):
    runs = {}
    for period in range(1, len(words)):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - start >= 2 * period:
                runs.setdefault((start, i), period)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in runs.items() if e - s >= max(least_words, least_repeats * q))


def _texts(n):
    rng = random.Random(4)
    for _ in range(n):
        cycle = rng.choices("abcde", k=rng.randrange(1, 9))
        yield rng.choices("abc", k=rng.randrange(30)) + (cycle * 8)[: rng.randrange(60)] + rng.choices("abc", k=rng.randrange(9))


def test_runs_of_random_words():
    for words in _texts(300):
        for limits in ((2, 2), (6, 4)):
            assert runs_of(list(map(ord, words)), *limits) == _brute_force(words, *limits)


def test_runs_and_collapsed_texts_of_documents(spark):
    rows = [" \n ".join(words) for words in _texts(200)] + [None, "", " \t", "ha " * 3000, "é " * 7 + "end", "é " * 7 + "end"]
    docs = spark.createDataFrame(list(enumerate(rows)), "runs long, text string").withColumnRenamed("runs", "doc_id")
    for least_repeats in (2, 4):
        for r in find_periodic_runs(docs, least_repeats=least_repeats).collect():
            words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
            runs = _brute_force(words, 6, least_repeats) if len(words) < 3000 else [(0, 3000, 1)]
            gone = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert [tuple(x) for x in r.runs] == runs
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_most_repeated_run_comes_first(spark):
    # Made up: two runs of five repeats and one of four; the earlier of the two is named.
    text = "a b c d " * 4 + "x y " + "p q " * 5 + "z " + "r s " * 5
    docs = spark.createDataFrame([(1, text), (2, "no run"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in periodic_run_digests(docs).collect()}
    assert got == {1: (3, 18, 10, 2, 5000), 2: (0, None, None, None, None), None: (0, None, None, None, None)}
    assert periodic_run_digests(docs.limit(0)).collect() == []

"""Licence notices in texts by a positional index of rare words.

Each template is a phrase of a usual notice, word by word; a licence has several. Most of its
words are common, so texts are looked up by the template's rarest ones: the
corpus gives every template word its inverse document frequency, and the two
highest are the template's posting. A text's positions of both words are moved
back by where they stand in the template; a start that both agree on is a
candidate, and the phrase is checked there word by word. A long phrase may have
a few words changed; its numbers, which tell versions apart, may not.

Only built-in functions are used. Words are runs of letters and digits, with
any non-ASCII character among them; case is ignored.

Rows: null and empty texts have no words and no labels. Repeated rows are
treated alike; other columns pass through, and a column named like an output
is replaced.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.llm.arrow_maps import free_name

RARE_WORDS = 2
# Share of a phrase's words that must agree, if it has at least this many.
LEAST_SHARE = 0.8
LONG_PHRASE = 10


@dataclass(frozen=True)
class Template:
    label: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.phrase.split()


#: Phrases of each licence's usual notices: file header, title, body or identifier. One is enough.
TEMPLATES = [
    Template("mit", "under the mit license", base=True),
    Template("apache-2", "apache license version 2", base=True),
    Template("cc-by-nc", "cc by nc", base=True),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-sa", "cc by sa"),
    Template("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    Template("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    Template("gpl-3", "spdx license identifier gpl 3 0"),
    Template("gpl-2", "spdx license identifier gpl 2 0"),
    Template("mpl-2", "mozilla public license v 2 0"),
    Template("mpl-2", "spdx license identifier mpl 2 0"),
    Template("mit", "mit license copyright"),
    Template("mit", "spdx license identifier mit"),
    Template("apache-2", "spdx license identifier apache 2 0"),
    Template("bsd", "spdx license identifier bsd"),
    Template("reserved", "all rights reserved"),
]

PLACE = "struct<start:int,label:string,base:boolean,share:double>"


def text_words(text: Column) -> Column:
    # Lower case of a few non-ASCII letters is ASCII, so words are cut first; no template has the letter k that one of them gives.
    pieces = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.filter(pieces, lambda w: w != "")


def word_weights(docs: DataFrame, templates: list[Template], words: str) -> dict[str, float]:
    """Inverse document frequency of each template word, over all documents."""
    wanted = sorted({w for t in templates for w in t.words})
    present = docs.select(F.explode(F.array_intersect(F.col(words), F.array(*map(F.lit, wanted)))).alias("word"))
    # One row per template word at most.
    counts = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    return {w: -math.log1p(counts.get(w, 0)) for w in wanted}


def _places(hits: Column, words: Column, template: Template, weights: dict[str, float]) -> Column:
    phrase = template.words
    rare = sorted(range(len(phrase)), key=lambda i: (-weights[phrase[i]], i))[:RARE_WORDS]

    def starts(i: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == phrase[i]), lambda h: h["at"] - i)

    agreed = starts(rare[0])
    for i in rare[1:]:
        agreed = F.array_intersect(agreed, starts(i))
    numbers = [i for i, w in enumerate(phrase) if w.isdigit()]
    least = LEAST_SHARE if len(phrase) >= LONG_PHRASE and not template.base else 1.0

    def place(start: Column) -> Column:
        here = F.slice(words, F.greatest(start, F.lit(0)) + 1, len(phrase))
        equal = F.zip_with(here, F.array(*map(F.lit, phrase)), lambda w, p: w.eqNullSafe(p))
        share = F.size(F.filter(equal, lambda e: e)) / len(phrase)
        kept = (start >= 0) & (share >= least)
        for i in numbers:
            kept &= F.get(equal, F.lit(i))
        found = F.struct(start.alias("start"), F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), share.alias("share"))
        return F.when(kept, found)

    return F.array_compact(F.transform(agreed, place))


def find_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES, text: str = "text") -> DataFrame:
    """Add `n_words` and `licenses`: start (in words), label, base and share of equal words of every phrase found, in order."""
    split = F.transform(text_words(F.col(text)), F.lower)
    weights = word_weights(docs.select(split.alias("words")), templates, "words")
    rare = set()
    for t in templates:
        rare |= set(sorted(t.words, key=lambda w: (-weights[w], t.words.index(w)))[:RARE_WORDS])
    known = F.array(*map(F.lit, sorted(rare)))
    # Few texts have any of the rare words; only those are indexed by position.
    words, hit = free_name(docs, "_words"), free_name(docs, "_hits")
    placed = F.transform(F.col(words), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = F.when(F.arrays_overlap(words, known), F.filter(placed, lambda h: F.array_contains(known, h["word"])))
    indexed = docs.withColumn(words, split).withColumn(hit, hits)
    found = F.concat(*(_places(F.col(hit), F.col(words), t, weights) for t in templates))
    found = F.when(F.col(hit).isNotNull(), F.array_sort(found)).otherwise(F.array().cast(f"array<{PLACE}>"))
    return indexed.withColumns({"n_words": F.size(words).cast("long"), "licenses": found}).drop(words, hit)

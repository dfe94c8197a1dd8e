"""The text operators against brute force, on small rows made up for the tests."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from mercator.llm import (
    bpe,
    contamination,
    licenses,
    near_duplicates,
    page_text,
    quality,
    repeated_passages,
    secrets,
    toxicity,
    url_filter,
)
from mercator.llm.queries import read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


LONG = _words(1, 60)
#: Made up: nulls, empty and repeated rows, a near copy, and a very long word.
TEXTS = [
    (1, LONG),
    (2, None),
    (3, ""),
    (4, LONG + " end"),
    (5, "x" * 5000),
    (6, " \t\n "),
    (7, _words(2, 40) + " " + " ".join(LONG.split()[5:35])),
    (7, _words(2, 40) + " " + " ".join(LONG.split()[5:35])),
    (8, "One  twoé three."),
    (None, LONG),
]


def _docs(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, None, f"s{i}", None if t is None else len(t)) for i, t in rows], SCHEMA)


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    docs = _docs(spark, [*TEXTS, (9, "a<|endoftext|>b \x1c c\n\n  d"), (10, " " * 900 + "ab1!" * 90)])
    vocabulary = read_vocabulary()
    for r in bpe.decode_texts(bpe.encode_texts(docs, vocabulary), vocabulary).collect():
        assert r.token_ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_benchmark_matches_are_the_longest_and_placed(spark):
    items = [("a", " ".join(LONG.split()[10:40]).upper()), ("b", "twoé three"), (None, None), ("c", ""), ("b", "absent")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes in (contamination.PART_BYTES, 50):
        found = contamination.find_benchmark_matches(_docs(spark), benchmark, part_bytes=part_bytes)
        got = {r.doc_id: r for r in found.collect()}
        assert [tuple(m) for m in got[1].matches] == [("a", 0, 10, 30)]
        assert (got[1].n_words, got[1].n_hit) == (60, 30)
        assert [tuple(m) for m in got[8].matches] == [("b", 0, 1, 2)]
        assert (got[2].n_words, got[3].n_hit, got[5].matches) == (0, 0, [])
    assert {r.doc_id for r in contamination.drop_contaminated(_docs(spark), benchmark).collect()} == {2, 3, 5, 6}


def test_passages_that_stand_earlier_are_removed(spark):
    rows = [r for r in TEXTS if r[0] is not None]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeated_passages(_docs(spark)).collect()}
    seen = set()
    for i, text in dict(rows).items():
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert got[i] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert got[None][1] == 0


def test_near_duplicates_share_the_smallest_id(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(_docs(spark)).collect()}
    assert got == {1: (56, 1), 2: (0, 2), 3: (0, 3), 4: (57, 1), 5: (1, 5), 6: (0, 6), 7: (66, 7), 8: (1, 8), None: (56, None)}
    kept = near_duplicates.drop_near_duplicates(_docs(spark))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7, 7, 8]


def test_near_duplicates_in_a_large_group_equal_brute_force(spark, monkeypatch):
    # Made up: one text with 0 to 12 of its words replaced, so many pairs are just above or below the threshold.
    monkeypatch.setattr(near_duplicates, "GREATEST_DEPTH", near_duplicates.FIRST_DEPTH)
    rng, rows = random.Random(5), []
    for i in range(80):
        words = _words(3, 100).split()
        for k in rng.sample(range(100), i % 13):
            words[k] = f"w{rng.randrange(40)}"
        rows.append((i, " ".join(words)))
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = min(least[a], least[b])
    found = near_duplicates.find_near_duplicates(_docs(spark, rows), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == least
    assert 1 < len(set(least.values())) < 80


def test_pairs_at_the_threshold_still_meet_at_the_greatest_depth(spark):
    # Made up: 2000 pairs that share 80 of 100 words, branched as if all their nodes were large.
    texts = [" ".join([f"p{i // 2}x{k}" for k in range(80)] + [f"o{i}x{k}" for k in range(10)]) for i in range(4000)]
    sets = near_duplicates.summarise_sets(_docs(spark, list(enumerate(texts))), 1).withColumnRenamed("doc_id", "id").cache()
    nodes = near_duplicates.branch(near_duplicates.at_roots(sets, 0.8, 0.999), near_duplicates.FIRST_DEPTH, 0.8)
    for _ in range(near_duplicates.FIRST_DEPTH, near_duplicates.GREATEST_DEPTH, near_duplicates.DEEPER):
        nodes = near_duplicates.branch(nodes.join(sets, "id"), near_duplicates.DEEPER, 0.8)
    met = nodes.groupBy("node", F.expr("id div 2").alias("pair")).count().where("count = 2")
    assert met.select("pair").distinct().count() >= 0.995 * 2000


def test_secrets_are_placed_and_only_owned_ones_redacted(spark):
    # Made-up credentials: one copied by many owners, one that a single owner has.
    rows = [(i, f"é password = 'copied-example{i // 9}' end") for i in range(5)] + [(9, "api_key: owned-secret-1 x token=short")]
    docs = _docs(spark, [*rows, (10, None), (11, "")])
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert spans[0] == [("assign", 2, 29)] and spans[9] == [("assign", 0, 23)] and spans[10] == []
    after = {r.doc_id: (r.text, r.n_chars) for r in secrets.redact_secrets(docs).collect()}
    assert after[9] == ("api_key: [REDACTED] x token=short", 33)
    assert after[0][0] == rows[0][1] and after[10] == (None, None)


def test_only_the_found_places_are_redacted(spark):
    # Made-up credentials, one of them across two blocks of a text, and an owner's value that also stands elsewhere.
    rows = [
        (1, "secret: information is power. More information about information."),
        (2, "x" * 990 + " token = 'Abc123-" + "é" * 3 + "' and password=Abc123-xyz, Abc123-xyz again"),
        (2, "y" * 985 + " token = '" + "ab12" * 10 + "'" + "z" * 3000 + " api_key=" + "0f" * 20),
        (None, "secret: owned-1-value 𝒳 end"),
    ]
    docs = _docs(spark, rows).withColumn("cuts", F.lit("own")).withColumn("blocks", F.lit(5))
    got = secrets.redact_secrets(docs)
    assert got.columns == docs.columns
    texts = {r.text for r in got.collect()}
    assert texts == {
        rows[0][1],
        "x" * 990 + " token = 'Abc123-" + "é" * 3 + "' and password=[REDACTED], Abc123-xyz again",
        "y" * 985 + " token = '[REDACTED]'" + "z" * 3000 + " api_key=[REDACTED]",
        "secret: [REDACTED] 𝒳 end",
    }


def test_many_credentials_in_one_text_take_linear_time(spark):
    # Made-up values: 100,000 of them.
    text = " ".join(f"{i:032x}" for i in range(100_000))
    started = time.monotonic()
    got = secrets.redact_secrets(_docs(spark, [(1, text)])).first().text
    assert got == " ".join(["[REDACTED]"] * 100_000)
    assert time.monotonic() - started < 60


def test_url_rules_and_listed_hosts(spark):
    urls = ["https://a.example.com/en/1", "https://B.com/x?y", "http://x.net/es/", "http://spam.org/a", "http://fine.org", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).orderBy("page_id").collect()]
    assert got == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("b.com", "/x", "com/", "allow"),
        ("x.net", "/es/", "net/es/", "block"),
        ("spam.org", "/a", None, "block"),
        ("fine.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("h"), "id").alias("key"), (F.col("id") % 3 == 0).alias("listed"))
    cascade = url_filter.build_cascade(universe)
    asked = universe.join(F.broadcast(cascade.frame(spark))).withColumn("held", cascade.holds(F.col("key")))
    assert asked.where("held != listed").count() == 0 and len(cascade.levels) > 1


def test_license_phrases_by_word_position(spark):
    docs = _docs(spark, [(1, "It is Released under the MIT-License; cc by  nc"), (2, None), (3, "the mit license under")])
    got = {r.doc_id: (r.n_words, [(p.start, p.label) for p in r.licenses]) for r in licenses.find_licenses(docs).collect()}
    assert got == {1: (10, [(3, "mit"), (7, "cc-by-nc")]), 2: (0, []), 3: (4, [])}


def test_usual_file_headers_are_labelled(spark):
    gpl = "# the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or"
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */"
    docs = _docs(spark, [(1, gpl), (2, mpl), (3, "// SPDX-License-Identifier: Apache-2.0"), (4, "MIT License\n\nCopyright (c) 2020")])
    got = {r.doc_id: {p.label for p in r.licenses} for r in licenses.find_licenses(docs).collect()}
    assert got == {1: {"gpl-3"}, 2: {"mpl-2"}, 3: {"apache-2"}, 4: {"mit"}}


def test_long_notices_may_differ_in_words_but_not_in_numbers(spark):
    gpl = "GNU General Public License as published by the Free Software Foundation, either version {}"
    docs = _docs(spark, [(1, gpl.format(3)), (2, gpl.format(2)), (3, gpl.format(3).replace("published", "issued")), (4, gpl.format(9)), (5, "under an mit license"), (6, "published"), (7, "published")])
    got = {r.doc_id: [(p.label, round(p.share, 2)) for p in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert got == {1: [("gpl-3", 1.0)], 2: [("gpl-2", 1.0)], 3: [("gpl-3", 0.93)], 4: [], 5: [], 6: [], 7: []}


def test_words_repeated_on_both_sides_take_linear_time(spark):
    docs, benchmark = _docs(spark, [(1, "ha " * 100_000)]), spark.createDataFrame([("a", "ha " * 100_000)], "item_id string, text string")
    started = time.monotonic()
    r = contamination.find_benchmark_matches(docs, benchmark).first()
    assert r.n_hit == 100_000 and [tuple(m) for m in r.matches] == [("a", 0, 0, 100_000)]
    assert time.monotonic() - started < 30


def test_quality_order_never_changes_the_verdict(spark):
    docs = _docs(spark, [*TEXTS, (20, "word&&& " * 30), (21, "A B C\n" * 30)])
    rules = quality.BASE_RULES + quality.STYLE_RULES
    kept = {r.doc_id for r in quality.judge_quality(docs, rules).where("kept").collect()}
    assert kept == {r.doc_id for r in quality.judge_quality(docs, rules[::-1]).where("kept").collect()} == {1, 4, 7, None}
    assert {r.doc_id: r.n_dup_lines for r in quality.measure_quality(docs).collect()}[21] == 29


def test_toxic_words_are_learnt_from_labels(spark):
    rows = [(i, _words(i, 50) + (" you vile fool" if i % 4 == 0 else "")) for i in range(400)]
    docs = _docs(spark, [*rows, (900, None)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= scored[900] < 0.5


def _toxic_docs(spark):
    # Made up: every fourth text has an insult.
    return _docs(spark, [(i, _words(i, 50) + (" you vile fool" if i % 4 == 0 else "")) for i in range(400)])


def test_toxicity_does_not_depend_on_the_order_of_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CALIBRATION_ROWS", 60)
    docs, rows = _toxic_docs(spark), sorted(((i, int(i % 4 == 0)) for i in range(300)), key=lambda r: -r[1])
    for ordered in (rows, rows[::-1]):
        labels = spark.createDataFrame(ordered, "doc_id long, toxic int").coalesce(1)
        scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
        assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))


def test_clean_documents_stay_without_labels_of_both_classes(spark):
    docs = _toxic_docs(spark)
    for rows in ([], [(1000, 1), (1001, 0)], [(0, 1), (4, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("score < 0.5").count() == 400


def test_toxicity_is_the_same_with_few_frequent_words(spark, monkeypatch):
    docs = _toxic_docs(spark)
    docs = docs.union(docs.where("doc_id < 8"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = []
    for frequent in (toxicity.FREQUENT_WORDS, 2):
        monkeypatch.setattr(toxicity, "FREQUENT_WORDS", frequent)
        model = toxicity.train(docs, labels)
        scores.append([r.score for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()])
    assert model.words.others is not None and len(scores[0]) == 408
    assert scores[1] == pytest.approx(scores[0])


def test_main_text_leaves_out_page_furniture():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>One <b>b</b>old.<p>Two</p><aside>more</aside><script>x='</p>'</script></article><div class='comments'>hi</div></body>"
    )
    assert page_text.main_text(page) == "A & B One bold. Two"
    assert page_text.main_text("") == "" and page_text.main_text("plain") == "plain"


def test_main_text_keeps_short_and_linked_lines_between_long_ones():
    long, verse = "A long line of the text. " * 5, [f"Verse {i}" for i in range(8)]
    body = [long.strip(), *verse, "<a href=/x>A linked line</a>", long.strip()]
    menu = "".join(f"<div><a href=/{i}>Menu {i}</a></div>" for i in range(6))
    whole = " ".join(body).replace("<a href=/x>", "").replace("</a>", "")
    text = "".join(f"<p>{line}</p>" for line in body)
    assert page_text.main_text(f"<body>{menu}<div>{text}</div>{menu}</body>") == whole
    assert page_text.main_text(f"<body>{menu}<p>Tagline</p><article>{text}</article><p>Imprint</p>{menu}</body>") == whole
    assert page_text.main_text(f"<article>{text}</article>{menu}<article>Short</article>") == whole + " Short"


LONG_LINE = " ".join(["A long line of the text."] * 5)


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<div class='layout has-sidebar'><article><p>{LONG_LINE}</article></div>", LONG_LINE),
        (f"<article><section id=cookies><h2 id=related-work>Related</h2><p>{LONG_LINE}</section></article>", f"Related {LONG_LINE}"),
        (f"<div>Site</div><div>Tagline</div><div><h1>T</h1><p>{LONG_LINE}<p>a<p>b<p>c<p>d</div><div>Copyright</div>", f"T {LONG_LINE} a b c d"),
        (f"<form><div class=sidebar-page><div class=sidebar>side</div><p>{LONG_LINE}</div></form>", LONG_LINE),
        (f"<article><p>{LONG_LINE}</article><div id=comments><article>{LONG_LINE * 9}</article></div>", LONG_LINE),
        ("<p>H<img>el<big>l</big>o 3 < 4 &lt;b&gt;<script>'</p>'</script>", "Hello 3 < 4 <b>"),
        ("<p title='>never closed>Some text<p>more", "never closed>Some text more"),
    ],
)
def test_main_text_of_usual_layouts(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<div class=ad>x", "<p>x", "<", "</", "<div", "<b a='", "<b a='>", "<script>", "<!--", "</div>", "<a href=x>"])
def test_unclosed_markup_takes_linear_time(part):
    started = time.monotonic()
    page_text.main_text(part * 100_000 + ">")
    assert time.monotonic() - started < 20


def test_main_text_of_null_and_repeated_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x</p>"), (3, "<p>x</p>")], "text int, html string")
    assert sorted(r.text for r in page_text.extract_main_text(pages.withColumnRenamed("text", "page_id")).collect()) == ["", "", "x", "x"]
    assert page_text.extract_main_text(pages).columns == ["html", "text"]
    assert page_text.extract_main_text(pages.limit(0)).collect() == []


def test_empty_tables(spark):
    docs = _docs(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (
        contamination.find_benchmark_matches(docs, benchmark),
        near_duplicates.find_near_duplicates(docs),
        repeated_passages.remove_repeated_passages(docs),
        secrets.redact_secrets(docs),
        licenses.find_licenses(docs),
        quality.judge_quality(docs),
        toxicity.score_toxicity(docs, toxicity.train(docs, labels)),
        url_filter.filter_urls(docs.withColumnRenamed("text", "url")),
    ):
        assert out.collect() == []

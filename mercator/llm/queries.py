"""The operators of this subpackage applied to stored tables.

Each function takes (spark, tables_dir) and returns one row per document or
page, with digests of texts, ids and places in their stead where those are long.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm import (
    bpe,
    contamination,
    licenses,
    near_duplicates,
    page_text,
    periodic_runs,
    quality,
    ranked_search,
    repeated_passages,
    secrets,
    token_files,
    toxicity,
    url_filter,
)
from mercator.llm.stored import stored
from mercator.session import scratch_dir
from mercator.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents judged by the share of their words that stand in benchmark passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    docs, vocabulary = read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_vocabulary()
    tokens = bpe.encode_texts(docs, vocabulary).drop("text")
    decoded = bpe.decode_texts(tokens, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    docs = quality.judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    measured = quality.measure_quality(docs)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", *quality.MEASURES, base_failed.alias("base_failed"), "kept")


def held_out(doc_id="doc_id"):
    """True for the fifth of the documents whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of documents not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, on shingles of two words."""
    found = near_duplicates.find_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    pages = page_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    docs = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and how many of their values look live."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = stored(secrets.find_secrets(docs).drop("text"), "secrets")
    judged = secrets.judge_secrets(found).groupBy("doc_id").agg(F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.join(judged, "doc_id", "left").select(
        "doc_id",
        *(_count_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked by its address."""
    judged = url_filter.filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document; the score is the share of a notice's words that agree."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda p: p["base"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base)["start"].cast("long").alias("first_word"),
        F.array_max(base)["start"].cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"),
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, size and checksum in token files written from all documents."""
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), read_vocabulary(), folder)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return token_files.read_token_files(spark, folder).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The most often repeated run of every document (doc_id, text), and digests of all runs and of the collapsed text."""
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    # Quotients of word counts below 2^26 are distinct as doubles if they are distinct at all.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

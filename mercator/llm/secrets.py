"""Credentials in texts, and who owns them.

Candidates are found by pattern in every text. A value that many owners have
is an example copied from documentation; one that few owners have, and that is
not just a word, looks live. So each candidate value is hashed and counted over the whole corpus by
distinct owners and distinct documents, and that decides what is redacted.

Only built-in functions are used. Places are code points, ends exclusive.

Rows: null and empty texts hold no candidates. Repeated rows and rows that
share a doc_id count as one document. A null owner counts as one owner of its
own. Rows without doc_id are treated like others. Other columns pass through,
whatever their names; only one named `secrets` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.llm.stored import stored


@dataclass(frozen=True)
class Kind:
    """`hint` is a quick test for texts worth searching; `value` is the pattern's group that holds the secret."""

    name: str
    hint: str
    pattern: str
    value: int = 0
    least_chars: int = 0


_ASSIGNED = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"

KINDS = [
    Kind("assign", _ASSIGNED, _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", value=2, least_chars=8),
    Kind("access", "AKIA[A-Z0-9]{12}", "AKIA[A-Z0-9]+", least_chars=16),
    Kind("hex", "[0-9a-f]{32}", "[0-9a-f]{32,}"),
    Kind("forge", "gh[pousr]_[A-Za-z0-9]{36}", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Kind("jwt", r"eyJ[\w-]{8,}\.eyJ", r"eyJ[\w-]{8,}\.eyJ[\w-]+\.[\w-]+"),
    Kind("key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
]

# A value that this many owners have is a copied example.
EXAMPLE_OWNERS = 3
REDACTED = "[REDACTED]"

# An assigned value without any of this is taken for a word.
_RANDOM = "[0-9]|[a-z][A-Z]"
# Characters of a text that are rebuilt together.
BLOCK_CHARS = 1000

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _running_sums(sizes: Column) -> Column:
    """The sum of each number and all before it, by adding the number 1, 2, 4, ... places earlier in turn."""
    steps = F.array(*(F.lit(1 << k) for k in range(30)))

    def add(sums: Column, step: Column) -> Column:
        shifted = F.transform(sums, lambda n, i: n + F.when(i >= step, F.get(sums, i - step)).otherwise(0))
        return F.when(F.size(sums) > step, shifted).otherwise(sums)

    return F.aggregate(steps, sizes, add)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Matches of one kind with their places: the text between matches says where each one ends."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    sizes = F.zip_with(F.split(text, kind.pattern, -1), found, lambda gap, m: F.length(gap) + F.coalesce(F.length(m), F.lit(0)))

    def place(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.value)
        start = (end - F.length(match)).alias("start")
        return F.struct(start, F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), value.alias("value"))

    placed = F.filter(F.zip_with(found, _running_sums(sizes), place), lambda s: F.length(s["value"]) >= max(1, kind.least_chars))
    return F.when(text.rlike(kind.hint), placed.cast(f"array<{SPAN}>")).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(docs: DataFrame, kinds: list[Kind] = KINDS, text: str = "text") -> DataFrame:
    """Add `secrets`, the candidates of every text by start and then by kind as listed."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("secrets", F.array_sort(F.concat(*(_spans(whole, i, k) for i, k in enumerate(kinds)))))


def judge_secrets(found: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """doc_id, value, n_owners, n_documents and live, for each candidate value of each document.

    `found` needs doc_id, the owner and secrets.
    """
    each = found.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.explode("secrets.value").alias("value"))
    each = each.withColumn("value_sha256", F.sha2("value", 256)).distinct()
    # Distinct pairs come first, so a value found everywhere is counted from partial sums.
    owners = each.select("value_sha256", "owner").distinct().groupBy("value_sha256").agg(F.count("*").alias("n_owners"))
    documents = each.select("value_sha256", "doc_id").distinct().groupBy("value_sha256").agg(F.count("*").alias("n_documents"))
    judged = each.join(owners, "value_sha256").join(documents, "value_sha256")
    live = (F.col("n_owners") < example_owners) & F.col("value").rlike(_RANDOM)
    return judged.select("doc_id", "value", "n_owners", "n_documents", live.alias("live")).distinct()


def _places_of_live_values(docs: DataFrame, owner: str) -> DataFrame:
    """text_md5, block and cuts of each block of the texts that hold live values, in order of the blocks.

    A cut has the first and end character, within the block, of a live value.
    """
    found = find_secrets(docs.select("doc_id", owner, "text")).where(F.size("secrets") > 0)
    found = stored(found.select("doc_id", owner, F.md5("text").alias("text_md5"), F.length("text").alias("n"), "secrets"), "secrets")
    live = judge_secrets(found, owner).where("live").select("value").distinct()
    each = found.select("text_md5", "n", F.explode("secrets").alias("secret")).distinct().select("text_md5", "n", "secret.end", "secret.value")
    cuts = each.join(live, "value").select("text_md5", "n", (F.col("end") - F.length("value")).alias("start"), "end")
    blocks = F.expr(f"sequence(start div {BLOCK_CHARS}, (end - 1) div {BLOCK_CHARS})")
    cuts = stored(cuts.withColumn("block", F.explode(blocks)), "cuts")
    begin = F.col("block") * BLOCK_CHARS
    inside = F.struct((F.col("start") - begin).alias("start"), F.least(F.col("end") - begin, F.lit(BLOCK_CHARS)).alias("end"))
    # Blocks without a cut are listed too, so that they pair up with the blocks of the text.
    every = cuts.select("text_md5", "n").distinct().select("text_md5", F.explode(F.expr(f"sequence(0L, (n - 1) div {BLOCK_CHARS})")).alias("block"))
    listed = cuts.select("text_md5", "block", inside.alias("cut")).unionByName(every, allowMissingColumns=True)
    return listed.groupBy("text_md5", "block").agg(F.array_sort(F.collect_set("cut")).alias("cuts"))


def _cut_block(block: Column, cuts: Column) -> Column:
    """The block with every cut replaced; a cut that began in the block before leaves nothing here."""

    def replace(done: Column, cut: Column) -> Column:
        before = F.substring(block, done["at"] + 1, F.greatest(cut["start"] - done["at"], F.lit(0)).cast("int"))
        mark = F.when((cut["start"] >= 0) & (cut["start"] >= done["at"]), REDACTED).otherwise("")
        return F.struct(F.greatest(done["at"], cut["end"].cast("int")).alias("at"), F.concat(done["text"], before, mark).alias("text"))

    return F.aggregate(
        cuts,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        replace,
        lambda done: F.concat(done["text"], F.substring(block, done["at"] + 1, F.lit(BLOCK_CHARS))),
    )


def redact_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """The documents, in their own columns, with live-looking credentials replaced; n_chars follows the text.

    Only the places where a credential was found change; the same characters elsewhere stay. Long texts are cut
    in blocks, so the time grows in proportion to a text's length however many credentials it holds.
    """
    cuts = _places_of_live_values(docs, owner).groupBy("text_md5").agg(F.array_sort(F.collect_list(F.struct("block", "cuts"))).alias("blocks"))
    rows = docs.select(F.struct("*").alias("row"), F.md5("text").alias("text_md5")).join(cuts, "text_md5", "left")
    blocks = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    text = F.array_join(F.zip_with(blocks, "blocks", lambda block, cut: _cut_block(block, cut["cuts"])), "")
    changed = F.col("blocks").isNotNull()
    new = {"text": F.when(changed, text).otherwise(F.col("row.text"))}
    out = rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns), changed.alias("_changed"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("_changed"), F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)

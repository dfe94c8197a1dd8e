"""URL filtering with a cascade of Bloom filters.

A Bloom filter of the listed keys lets some others through. The corpus's keys
are all known, so those false positives are found and put into a second filter,
the listed keys that pass this one by mistake into a third, and so on until a
filter makes no mistake. The number of filters that a key passes in a row then
says exactly whether it is listed, without a join over the pages.

Rules are listed by host and start of path. A page asks for all its keys, from
the longest host and path to the shortest, and the first one listed decides. The
lists of allowed and of blocked keys, and that of unwanted hosts, are a cascade
each. Only built-in functions are used. A filter is one row of bits, sent to all
tasks, so its size is checked: `MOST_BITS` has room for some 50 million keys.

Rows: a null url or one without `://` has an empty host and path, and no rule
fits it. Repeated rows are judged alike. Other columns pass through, and those
named like an output are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.llm.stored import stored

BITS_PER_KEY = 10
HASHES = 5
# Largest filter that is sent to every executor (64 MiB).
MOST_BITS = 1 << 29


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


#: Whole domains and language sections that are let in or kept out.
RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]

#: Words in a host name that mark hosts to keep out when no rule fits.
UNWANTED_HOST_WORDS = ["ads", "adult", "bet", "casino", "cheap", "farm", "loan", "pills", "poker", "porn", "spam", "track", "viagra", "xxx"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _bits(key: Column, level: int, size: int) -> Column:
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(size)) for i in range(HASHES)))


def _passes(filter_bits: Column, key: Column, level: int, size: int) -> Column:
    """Whether all of the key's bits are set."""
    return F.forall(
        _bits(key, level, size),
        lambda b: F.getbit(F.get(filter_bits, F.floor(b / 64).cast("int")), (b % 64).cast("int")) == 1,
    )


def _filter_of(keys: DataFrame, level: int, size: int) -> list[int]:
    """The Bloom filter of `keys` as 64-bit words."""
    spots = keys.select(F.explode(_bits(F.col("key"), level, size)).alias("bit"))
    words = spots.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    held = {r["word"]: r["bits"] for r in words.collect()}
    return [held.get(i, 0) for i in range(size // 64)]


class Cascade:
    """Exact membership of the keys of one universe in a list."""

    def __init__(self, levels: list[tuple[int, list[int]]]):
        self.levels = levels

    def frame(self, spark) -> DataFrame:
        """The filters as one row, to be sent to every task that asks."""
        columns = "struct<" + ",".join(f"f{i}:array<bigint>" for i in range(len(self.levels))) + ">"
        return spark.createDataFrame([(tuple(bits for _, bits in self.levels),)], f"_filters {columns}")

    def holds(self, key: Column, filters: str = "_filters") -> Column:
        """True for listed keys, by the `filters` column of frame(). A key stops at the first filter that lacks it: at an even one it is not listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            passes = _passes(F.col(f"{filters}.f{level}"), key, level, self.levels[level][0])
            answer = F.when(passes, answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(universe: DataFrame) -> Cascade:
    """A cascade over the distinct keys of `universe` (key, listed). Fails if a filter would be too large to send out."""
    spark = universe.sparkSession
    inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
    levels: list[tuple[int, list[int]]] = []
    while (n := inside.count()) or not levels:
        size = 64 * max(1, -(-n * BITS_PER_KEY // 64))
        if size > MOST_BITS:
            raise ValueError(f"{n} listed keys need a filter of more than {MOST_BITS} bits")
        level = len(levels)
        levels.append((size, _filter_of(inside, level, size)))
        one = Cascade([(size, levels[-1][1])])
        passes = _passes(F.col("_filters.f0"), F.col("key"), level, size)
        wrong = outside.join(F.broadcast(one.frame(spark))).where(passes).select("key")
        inside, outside = stored(wrong, "passed"), inside
    return Cascade(levels)


def _rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Keys of all rules that would fit an address, the longest host first and then the longest path."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(lengths, reverse=True)))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(F.array_compact(starts), lambda p: F.concat(s, p))))


def _with_filters(df: DataFrame, cascade: Cascade, name: str) -> DataFrame:
    return df.join(F.broadcast(cascade.frame(df.sparkSession).withColumnRenamed("_filters", name)))


def filter_urls(pages: DataFrame, rules: list[UrlRule] = RULES, unwanted: list[str] = UNWANTED_HOST_WORDS, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` (allow or block).

    Where no rule fits, the verdict comes from the list of unwanted hosts: those with an unwanted word in their name.
    """
    spark, (host, path) = pages.sparkSession, split_url(F.col(url))
    lengths = sorted({len(r.path) for r in rules})
    addresses = pages.select(host.alias("host"), path.alias("path"))
    hosts = addresses.select(F.col("host").alias("key")).distinct()
    words = r"(^|[.-])(" + "|".join(unwanted) + r")([.-]|$)"
    unwanted_hosts = build_cascade(stored(hosts.withColumn("listed", F.col("key").rlike(words)), "hosts"))
    # Every key that some page could be judged by, so that both lists are exact for all pages.
    keys = addresses.select(F.explode(_rule_keys(F.col("host"), F.col("path"), lengths)).alias("key")).distinct()
    known = spark.createDataFrame([(r.key, r.verdict) for r in rules], "key string, verdict string")
    keys = stored(keys.join(known, "key", "left"), "keys")
    lists = {v: build_cascade(keys.select("key", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed"))) for v in ("allow", "block")}

    row, judged = "row", pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    judged = _with_filters(judged, unwanted_hosts, "unwanted")
    for verdict, cascade in lists.items():
        judged = _with_filters(judged, cascade, verdict)
    listed = F.transform(
        _rule_keys(F.col("host"), F.col("path"), lengths),
        lambda k: F.when(lists["allow"].holds(k, "allow"), F.struct(k.alias("key"), F.lit("allow").alias("verdict"))).when(
            lists["block"].holds(k, "block"), F.struct(k.alias("key"), F.lit("block").alias("verdict"))
        ),
    )
    judged = judged.withColumn("rule", F.get(F.array_compact(listed), F.lit(0)))
    otherwise = F.when(unwanted_hosts.holds(F.col("host"), "unwanted"), "block").otherwise("allow")
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule.key"), "verdict": F.coalesce("rule.verdict", otherwise)}
    kept = [F.col(row)[c].alias(c) for c in pages.columns if c not in added]
    return judged.select(*kept, *(c.alias(name) for name, c in added.items()))

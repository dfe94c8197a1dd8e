"""Current versions of trade records, kept up to date as revised deliveries arrive.

Lines that agree in country, year, commodity code and flow are versions of one
record. Which one is current depends only on when its file arrived and on its
line id, so it is a maximum: partial results combine in any order, and later
deliveries merge into a stored table without reading the old lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.operators import admission as A
from mercator.sinks.intermediate import computed_once
from mercator.sinks.versioned import VersionedTable

RECORD_KEYS = ["country_key", "year", "comm_code", "flow_key"]
RECORD_SCHEMA = (
    "country_key string, year string, comm_code string, flow_key string, "
    "arrived_at timestamp, line_id long, trade_value double, n_versions long"
)
# Line ids that one slice of a record's versions spans.
SLICE = 1_000_000


def _current(versions: DataFrame) -> DataFrame:
    """The latest of `versions` for each record (unknown arrival is earliest), and the number of them all."""
    latest = F.max(F.struct("arrived_at", "line_id", "trade_value")).alias("latest")
    return versions.groupBy(*RECORD_KEYS).agg(latest, F.sum("n_versions").alias("n_versions")).select(*RECORD_KEYS, "latest.*", "n_versions")


def _versions(trades: DataFrame) -> DataFrame:
    """Every version of the records in `trades`, parsed lines with the arrival of their file."""
    used = trades.filter(A.value_base("country", "year", "comm_code", "flow", "trade_usd"))
    keys = [A.trimmed_key("country").alias("country_key"), "year", "comm_code", A.trimmed_key("flow").alias("flow_key")]
    return used.select(*keys, "arrived_at", "line_id", A.value().alias("trade_value"))


def record_versions(trades: DataFrame) -> DataFrame:
    """One current version for each record in `trades`, parsed lines with the arrival of their file."""
    return _current(_versions(trades).withColumn("n_versions", F.lit(1).cast("long")))


def value_revisions(trades: DataFrame) -> DataFrame:
    """Versions whose value differs from that of the version just before, with both values.

    A record may be on a large share of all lines. Its versions are therefore
    gathered by arrival and by slices of line ids, at most `SLICE` in each, and
    only the last version of a slice is handed on to the next.
    """
    piece = F.expr(f"line_id div {SLICE}").alias("piece")
    version = F.struct("line_id", "trade_value")
    slices = _versions(trades).groupBy(*RECORD_KEYS, "arrived_at", piece).agg(F.sort_array(F.collect_list(version)).alias("versions"))
    in_order = Window.partitionBy(*RECORD_KEYS).orderBy(F.col("arrived_at").asc_nulls_first(), "piece")
    slices = slices.withColumn("earlier", F.lag(F.element_at("versions", -1)).over(in_order))
    steps = F.transform("versions", lambda v, i: F.struct(v.alias("now"), F.coalesce(F.get("versions", i - 1), F.col("earlier")).alias("before")))
    found = slices.select(*RECORD_KEYS, "arrived_at", F.explode(steps).alias("step")).select(*RECORD_KEYS, "arrived_at", "step.*")
    changed = found.filter(F.col("before").isNotNull() & (F.col("now.trade_value") != F.col("before.trade_value")))
    return changed.select(
        "now.line_id", *RECORD_KEYS, F.col("before.line_id").alias("previous_line_id"), F.col("before.trade_value").alias("previous_value"),
        "now.trade_value", F.col("arrived_at").alias("revised_at"),
    )


def merge_records(store: VersionedTable, new_trades: DataFrame) -> bool:
    """Add the lines of new files to the stored records; only records with new versions are written."""
    if not store.live_versions():
        return store.append(record_versions(new_trades))
    fresh = computed_once(record_versions(new_trades), "new-records")
    if fresh.isEmpty():
        return False
    touched = store.read(RECORD_SCHEMA).join(fresh.select(*RECORD_KEYS), RECORD_KEYS, "left_semi")
    return store.append(_current(fresh.unionByName(touched)))


def current_records(store: VersionedTable) -> DataFrame:
    return store.read(RECORD_SCHEMA).drop("arrived_at")

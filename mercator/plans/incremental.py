"""Incremental maintenance of stored report tables as new files arrive.

The stored tables are `VersionedTable`s: a merge appends only the rows of
keys whose values changed or that are new, so untouched keys are never
rewritten, and a merge that changes nothing writes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.operators import admission as A
from mercator.operators.aggregates import minmax_by
from mercator.sinks.intermediate import computed_once
from mercator.sinks.versioned import VersionedTable

DEFAULT_CUTOFF = datetime(2018, 7, 1, tzinfo=timezone.utc)

MINMAX_KEYS = ["country", "year"]
MINMAX_SCHEMA = "country string, year int, min_value double, max_value double"
COUNT_STATE_KEYS = ["kind", "year", "file_id"]
COUNT_STATE_SCHEMA = "kind string, year string, file_id long, n_transactions long"


def with_arrival(trades: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with the arrival time of their file (NULL when unknown)."""
    return trades.join(files.select("file_id", "arrived_at"), "file_id", "left")


def arrived_by(cutoff: datetime) -> Column:
    """Lines of files that arrived at or before the cutoff, or at an unknown time."""
    return F.col("arrived_at").isNull() | (F.col("arrived_at") <= F.lit(cutoff))


def _minmax_of(lines: DataFrame) -> DataFrame:
    admitted = lines.filter(A.admits_country_year_minmax()).select(
        "country", A.year_int().alias("year"), A.value().alias("trade_value")
    )
    return minmax_by(admitted, "country", "year")


def build_minmax_store(store: VersionedTable, lines: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> None:
    """Store the per-country-year range table of the lines that arrived by the cutoff."""
    store.append(_minmax_of(lines.filter(arrived_by(cutoff))))


def merge_minmax(store: VersionedTable, new_lines: DataFrame) -> bool:
    """Fold newly arrived lines into the stored ranges; append changed and new keys only."""
    stored = store.read(MINMAX_SCHEMA).alias("o")
    fresh = _minmax_of(new_lines).alias("n")
    merged = fresh.join(stored, MINMAX_KEYS, "left").select(
        *MINMAX_KEYS,
        F.least("n.min_value", "o.min_value").alias("min_value"),
        F.greatest("n.max_value", "o.max_value").alias("max_value"),
        F.col("o.country").isNull().alias("__new"),
        F.col("o.min_value").alias("__old_min"),
        F.col("o.max_value").alias("__old_max"),
    )
    changed = merged.filter(
        F.col("__new")
        | ~F.col("min_value").eqNullSafe(F.col("__old_min"))
        | ~F.col("max_value").eqNullSafe(F.col("__old_max"))
    ).select(*MINMAX_KEYS, "min_value", "max_value")
    changed = computed_once(changed, "changed-ranges")
    if changed.isEmpty():
        return False
    return store.append(changed)


def _file_year_counts(lines: DataFrame) -> DataFrame:
    """Admitted lines of each file and year, and one row without year for a file's other lines."""
    year = F.when(A.admits_year_count(), F.col("year")).alias("year")
    return computed_once(lines.groupBy("file_id", year).agg(F.count(F.lit(1)).alias("n_transactions")), "file-years")


def _state_rows(counts: DataFrame, counted: DataFrame) -> DataFrame:
    """Rows of the stored state: `counts` per year, and the files that `counted` covers."""
    per_year = counts.select(F.lit("count").alias("kind"), "year", F.lit(None).cast("long").alias("file_id"), "n_transactions")
    files = counted.select("file_id").distinct().select(
        F.lit("file").alias("kind"), F.lit(None).cast("string").alias("year"), "file_id",
        F.lit(None).cast("long").alias("n_transactions"),
    )
    return per_year.unionByName(files)


def _year_counts(counted: DataFrame) -> DataFrame:
    return counted.filter(F.col("year").isNotNull()).groupBy("year").agg(F.sum("n_transactions").alias("n_transactions"))


def build_year_count_store(store: VersionedTable, lines: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> None:
    """Store per-year counts of the lines that arrived by the cutoff, with the files they include."""
    counted = _file_year_counts(lines.filter(arrived_by(cutoff)))
    store.append(_state_rows(_year_counts(counted), counted))


def merge_year_counts(store: VersionedTable, new_lines: DataFrame) -> bool:
    """Add lines of files not yet included; the counts and the file list commit together."""
    state = store.read(COUNT_STATE_SCHEMA)
    included = state.filter(F.col("kind") == "file").select("file_id")
    counted = _file_year_counts(new_lines.join(included, "file_id", "left_anti"))
    if counted.isEmpty():
        return False
    current = state.filter(F.col("kind") == "count").select("year", F.col("n_transactions").alias("known"))
    changed = _year_counts(counted).join(current, "year", "left").select(
        "year", (F.col("n_transactions") + F.coalesce("known", F.lit(0))).alias("n_transactions")
    )
    return store.append(_state_rows(changed, counted))


def stored_year_counts(store: VersionedTable) -> DataFrame:
    return store.read(COUNT_STATE_SCHEMA).filter(F.col("kind") == "count").select("year", "n_transactions")

"""Streaming jobs over delivered trade files as they land.

Delivered files land under a landing folder, either as Parquet files of
trade lines (the `trade_lines` schema) or as the delivered text itself; the
file source picks them up in arrival order, a bounded number of files per
micro-batch. Aggregating jobs keep their running
state in the checkpoint (Structured Streaming state store) and, after each
micro-batch, upsert the keys that changed into a result table. The result
tables are versioned by batch id, so a batch replayed after a restart is
recognised and skipped: every line counts once across stops and restarts.
They compact themselves into one base version now and then. No watermark is
set, so a late file still updates its old keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercator.functions.text import utc_date
from mercator.operators import admission as A
from mercator.plans.quality import clean_of, for_both_tables, quarantine_of, route_lines
from mercator.plans.tables import trade_balance_by_country_year
from mercator.sinks.versioned import VersionedTable
from mercator.sources.tables import TRADE_LINES_SCHEMA
from mercator.sources.trade_text import parse_trade_lines


FILES_PER_BATCH = 100

# Spark skips files this much older than the newest one seen, so it must exceed
# any delay. Names of files seen stay in the driver's memory for as long; archive
# landed files, or land fewer and larger ones, where there are very many.
OLDEST_FILE = "36500d"


def delivered_lines(
    spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH, fmt: str = "parquet"
) -> DataFrame:
    """Streaming frame of delivered trade lines, oldest landed files first, at most
    `files_per_batch` files per micro-batch.

    `fmt="parquet"`: landed files hold rows of the `trade_lines` schema.
    `fmt="text"`: landed files are the delivered text itself; each row is
    one line with its file's path (no line ids).
    """
    reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch, maxFileAge=OLDEST_FILE)
    if fmt == "parquet":
        return reader.schema(TRADE_LINES_SCHEMA).parquet(landing)
    if fmt == "text":
        return reader.text(landing).select(
            F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
        )
    raise ValueError(f"fmt must be 'parquet' or 'text', not {fmt!r}")


# A result table is compacted into one base version once this many versions
# would have to be read.
COMPACT_AFTER = 64


def commit_batch(table: VersionedTable, rows: DataFrame, batch_id: int, schema: str) -> None:
    """Upsert one micro-batch's rows under its batch id, compacting the table now and then."""
    if table.append(rows, seq=batch_id + 1) and table.live_versions() > COMPACT_AFTER:
        table.compact(schema)


def _upsert_into(table: VersionedTable, schema: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(table, batch, batch_id, schema)

    return write


def _trigger(writer, once: bool, every_seconds: int):
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every_seconds} seconds")


def _start(
    updates: DataFrame,
    table: VersionedTable,
    schema: str,
    checkpoint: str,
    name: str,
    once: bool,
    every_seconds: int = 30,
) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_into(table, schema))
        .queryName(name)
    )
    return _trigger(writer, once, every_seconds).start()


YEAR_COUNT_SCHEMA = "year string, n_transactions long"
FLOW_COUNT_SCHEMA = "flow string, n_transactions long"
COUNTRY_COUNT_SCHEMA = "country string, n_transactions long"
MINMAX_SCHEMA = "country string, year int, min_value double, max_value double"
BALANCE_SCHEMA = "country_key string, year string, export_value double, import_value double, balance double"
ARRIVAL_SCHEMA = "file_id long, n_lines long, n_used long"
QUARANTINE_SCHEMA = "line_id long, file_id long, reason string, line string"
CLEAN_SCHEMA = "line_id long, country string, year int, trade_value double"


class CountStream:
    """Running count per key of one report's admitted lines."""

    def __init__(self, spark: SparkSession, state_dir: str, key: str, schema: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.key = key
        self.schema = schema
        self.table = VersionedTable(spark, f"{self.state_dir}/result", [key])

    def updates(self, lines: DataFrame) -> DataFrame:
        raise NotImplementedError

    def start(
        self,
        landing: str,
        once: bool = True,
        files_per_batch: int = FILES_PER_BATCH,
        fmt: str = "parquet",
        every_seconds: int = 30,
    ) -> StreamingQuery:
        lines = parse_trade_lines(delivered_lines(self.spark, landing, files_per_batch, fmt))
        return _start(
            self.updates(lines),
            self.table,
            self.schema,
            f"{self.state_dir}/checkpoint",
            type(self).__name__,
            once,
            every_seconds,
        )

    def result(self) -> DataFrame:
        return self.table.read(self.schema)


class YearCountStream(CountStream):
    """Per-year counts under the year count report's admission."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir, "year", YEAR_COUNT_SCHEMA)

    def updates(self, lines: DataFrame) -> DataFrame:
        return lines.filter(A.admits_year_count()).groupBy("year").agg(F.count(F.lit(1)).alias("n_transactions"))


class FlowCountStream(CountStream):
    """Per-flow counts under the flow count report's admission."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir, "flow", FLOW_COUNT_SCHEMA)

    def updates(self, lines: DataFrame) -> DataFrame:
        return lines.filter(A.admits_flow_count()).groupBy("flow").agg(F.count(F.lit(1)).alias("n_transactions"))


class CountryCountStream(CountStream):
    """One country's count under the one-country count rules."""

    def __init__(self, spark: SparkSession, state_dir: str, country: str = A.DEFAULT_COUNTRY):
        super().__init__(spark, state_dir, "country", COUNTRY_COUNT_SCHEMA)
        self.country = country

    def updates(self, lines: DataFrame) -> DataFrame:
        return (
            lines.filter(A.admits_country_count(self.country))
            .groupBy(F.lit(self.country).alias("country"))
            .agg(F.count(F.lit(1)).alias("n_transactions"))
        )


class MinMaxStream(CountStream):
    """Value range per raw country and integer year; late files update old keys."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir, "country", MINMAX_SCHEMA)
        self.table = VersionedTable(spark, f"{self.state_dir}/result", ["country", "year"])

    def updates(self, lines: DataFrame) -> DataFrame:
        v = F.nanvl(A.value(), F.lit(None).cast("double"))
        return (
            lines.filter(A.admits_country_year_minmax())
            .groupBy("country", A.year_int().alias("year"))
            .agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"))
        )


class TradeBalanceStream(CountStream):
    """Export and import totals and their difference per trimmed, lower-cased country and raw year.

    The checkpoint holds both sums as doubles, so NaN and infinities stay in them once they have arrived.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir, "country_key", BALANCE_SCHEMA)
        self.table = VersionedTable(spark, f"{self.state_dir}/result", ["country_key", "year"])

    def updates(self, lines: DataFrame) -> DataFrame:
        return trade_balance_by_country_year(lines)


class ArrivalDayStream(CountStream):
    """Lines and usable records per UTC arrival date.

    Counts are kept per file. The manifest gives their dates only when the
    result is read, so a file registered after its lines arrived still counts
    on its own date. Files of unknown arrival are left out.
    """

    def __init__(self, spark: SparkSession, state_dir: str, files: DataFrame):
        super().__init__(spark, state_dir, "file_id", ARRIVAL_SCHEMA)
        self.files = files

    def updates(self, lines: DataFrame) -> DataFrame:
        used = A.admits_country_year_minmax().cast("long")
        return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(used).alias("n_used"))

    def result(self, files: DataFrame | None = None) -> DataFrame:
        """Counts per day, dated by `files` (the manifest as it is now) or the one given at the start."""
        known = (self.files if files is None else files).where("arrived_at is not null")
        dated = self.table.read(self.schema).join(known.select("file_id", "arrived_at").distinct(), "file_id")
        return dated.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("n_lines").cast("long").alias("n_lines"),
            F.sum("n_used").cast("long").alias("n_used"),
        )


class QuarantineStream:
    """Routes each arriving line to the clean table or to quarantine with its first failing rule.

    Both tables are appended once per micro-batch, under the batch id, so a
    batch replayed after a restart writes nothing twice. Rows written are never
    changed, so the tables are read as they stand and never compacted.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.quarantine = VersionedTable(spark, f"{self.state_dir}/quarantine", ["line_id"])
        self.clean = VersionedTable(spark, f"{self.state_dir}/clean", ["line_id"])

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        routed = for_both_tables(route_lines(parse_trade_lines(batch))).persist()
        self.clean.append(clean_of(routed), seq=batch_id + 1)
        self.quarantine.append(quarantine_of(routed), seq=batch_id + 1)
        routed.unpersist()

    def start(
        self, landing: str, once: bool = True, files_per_batch: int = FILES_PER_BATCH, every_seconds: int = 30
    ) -> StreamingQuery:
        writer = (
            delivered_lines(self.spark, landing, files_per_batch)
            .writeStream.option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .foreachBatch(self._write)
            .queryName("QuarantineStream")
        )
        return _trigger(writer, once, every_seconds).start()

    def result(self) -> DataFrame:
        return self.quarantine.read_appended(QUARANTINE_SCHEMA)

    def clean_rows(self) -> DataFrame:
        return self.clean.read_appended(CLEAN_SCHEMA)

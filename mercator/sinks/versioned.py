"""A keyed Parquet table updated by appending versions (merge on read).

Each update writes only the changed and new rows, as one Spark write into a
new `v-<seq>-<id>` folder; rows of untouched keys are never rewritten. A
version counts once its write committed (`_SUCCESS`); a failed attempt is
left in place and ignored. Readers take, per key, the row of the highest
committed version. Updates numbered by the caller (a stream's batch id) are
skipped when that number is already committed, so a replayed batch adds
nothing.

`compact` writes the current rows as a base version `v-<seq>-base-<id>`
holding everything up to version `seq`; readers start from the newest base,
so the history read stays short, and an update numbered at or below a base
is known to be folded in already.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.sinks.fs import is_committed, list_children


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def _folders(self) -> list[tuple[int, bool, str]]:
        """(seq, is_base, folder) of every version folder, committed or not."""
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v-"):
                parts = name.split("-")
                out.append((int(parts[1]), parts[2] == "base", f"{self.path}/{name}"))
        return out

    def _committed_after(self, seq: int) -> dict[int, str]:
        found: dict[int, str] = {}
        for number, is_base, folder in self._folders():
            if not is_base and number > seq and number not in found and is_committed(self.spark, folder):
                found[number] = folder
        return found

    def committed(self) -> dict[int, str]:
        """Committed update number -> folder (one folder per number), bases excluded."""
        return self._committed_after(0)

    def latest_base(self) -> tuple[int, str | None]:
        """Number and folder of the newest base; older ones are not looked at."""
        for seq, is_base, folder in sorted(self._folders(), reverse=True):
            if is_base and is_committed(self.spark, folder):
                return seq, folder
        return 0, None

    def _live(self) -> dict[int, str]:
        """Folders a reader needs: the newest base and the updates after it."""
        base_seq, base_folder = self.latest_base()
        live = self._committed_after(base_seq)
        if base_folder:
            live[base_seq] = base_folder
        return live

    def _holds(self, seq: int) -> bool:
        """Whether update `seq` is committed or folded into a base."""
        written = (folder for number, is_base, folder in self._folders() if number == seq and not is_base)
        return any(is_committed(self.spark, folder) for folder in written) or seq <= self.latest_base()[0]

    def next_seq(self) -> int:
        return max((seq for seq, _, _ in self._folders()), default=0) + 1

    def append(self, rows: DataFrame, seq: int | None = None) -> bool:
        """Write `rows` as a new version; False when `seq` is already committed or folded in."""
        if seq is None:
            seq = self.next_seq()
        elif self._holds(seq):
            return False
        rows.write.mode("errorifexists").parquet(f"{self.path}/v-{seq:012d}-{uuid.uuid4().hex[:8]}")
        return True

    def live_versions(self) -> int:
        return len(self._live())

    def compact(self, schema: str) -> None:
        """Write the current rows as a base version; older versions are no longer read."""
        live = self._live()
        if not live:
            return
        upto = max(live)
        self.read(schema).write.mode("errorifexists").parquet(
            f"{self.path}/v-{upto:012d}-base-{uuid.uuid4().hex[:8]}"
        )

    def read_all(self, schema: str) -> DataFrame:
        """Every live committed row with its version number in `__seq`."""
        live = self._live()
        if not live:
            return self.spark.createDataFrame([], f"{schema}, __seq long")
        paths = [live[s] for s in sorted(live)]
        rows = self.spark.read.schema(schema).parquet(*paths)
        seq = F.regexp_extract(F.col("_metadata.file_path"), r"/v-([0-9]+)-[^/]*/", 1).cast("long")
        return rows.withColumn("__seq", seq)

    def read_appended(self, schema: str) -> DataFrame:
        """All rows as they were written, for a table whose updates only ever add rows."""
        return self.read_all(schema).drop("__seq")

    def read(self, schema: str) -> DataFrame:
        """Current rows: per key, the row of the highest committed version."""
        rows = self.read_all(schema)
        values = [c for c in rows.columns if c not in self.keys and c != "__seq"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("__seq")).alias("__row")
        )
        return latest.select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in values])

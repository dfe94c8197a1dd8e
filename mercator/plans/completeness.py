"""Lines received against lines announced, for every delivery that anything is known of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_completeness(lines: DataFrame, files: DataFrame, notes: DataFrame) -> DataFrame:
    """One row for each file that has lines, is registered, or was announced.

    The latest note that states a number counts; `missing_lines` is null if there is none.
    """
    received = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    # A maximum skips nulls, so notes without a number only say that the file exists.
    stated = F.when(F.col("announced_lines").isNotNull(), F.struct("sent_at", "note_id", "announced_lines"))
    announced = notes.groupBy("file_id").agg(F.max(stated).alias("note"))
    registered = files.select("file_id", "path", "delivered_by")
    every = received.join(announced, "file_id", "full").join(registered, "file_id", "full")
    n_lines, n_announced = F.coalesce("n_lines", F.lit(0)).cast("long"), F.col("note.announced_lines")
    return every.select(
        "file_id", "path", "delivered_by", n_announced.alias("announced_lines"), n_lines.alias("n_lines"), (n_announced - n_lines).alias("missing_lines")
    )

"""Session settings and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, stream progress, stored
tables) write under the folder the cluster names in `spark.checkpoint.dir`.
It is read from the session, never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans shuffles at
# run time (coalescing small partitions, splitting skewed ones), and UTC is
# the time zone of every stored timestamp.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from the session.

    On a cluster the folder must be named in `spark.checkpoint.dir`. Only a
    local-mode session, where driver and executors share one machine, gets a
    fresh temporary folder when the setting is absent.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="mercator-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder name under the work folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)

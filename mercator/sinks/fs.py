"""Folder operations through the cluster's Hadoop file system.

Paths may be on any file system Spark reads (local, HDFS, object stores);
the calls go through the session's Hadoop configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write job into `path` committed (it left `_SUCCESS`)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a completely written folder to its final name (one rename)."""
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staged} as {final}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()

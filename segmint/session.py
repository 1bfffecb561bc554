"""Session-level helpers: where jobs keep their durable working data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for outputs and lineage cuts, from ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. When
    neither it nor a SparkContext checkpoint folder is set and the session
    runs in local mode, a new temporary folder becomes the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="segmint-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def _until_exit(spark: SparkSession, path: str, create: bool = False) -> None:
    """Remove ``path``, a folder made by this session, when the session's JVM ends."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if create:
        files.mkdirs(jvm_path)
    files.deleteOnExit(jvm_path)


def output_path(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Where a job writes: ``out`` if the caller names a folder, which a rerun overwrites.

    Otherwise a new folder under the work root, so that no call touches the
    results of another. It lasts as long as the session.
    """
    if out:
        return out.rstrip("/")
    path = f"{work_root(spark)}/segmint-output/{name}-{uuid.uuid4().hex}"
    _until_exit(spark, path, create=True)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work root for intermediate tables."""
    return f"{work_root(spark)}/segmint-tmp/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the work root and return it read back, which cuts its lineage.

    A lost executor then rereads files instead of recomputing what led to
    them. The folder is new for each call and is removed when the session's
    JVM ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    _until_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)

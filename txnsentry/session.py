"""Session settings and the shared work folder.

Jobs that need to persist intermediate results (iterative graph algorithms,
stream checkpoints, written layers) use the folder the cluster names in
``spark.checkpoint.dir``.  It must be storage every executor can reach.  Only
a local-mode session with no setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Ids written as text shrink to half with it, where the default leaves them nearly as they are.
COMPRESSION = "zstd"

# Settings every job relies on: UTC wall clock for hour/day extraction and
# adaptive execution for skewed joins and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "txnsentry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; hours and dates are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh scratch folder, which
    is then registered as its checkpoint directory.  On a cluster the setting
    is required, because a machine-local folder would not survive the loss of
    an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to storage shared by all executors")
    root = tempfile.mkdtemp(prefix="txnsentry-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df, made: list[str] | None = None):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    Used where a table feeds many joins or an iteration: it cuts the lineage
    (a lost executor re-reads the stored table instead of recomputing from the
    sources), keeps plans small, and the read-back still prunes columns and
    pushes filters into the scan.  The shuffle files behind it are removed once
    it is written, so a chain of tables needs the disk of its largest link only.
    ``made`` collects the folders written.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"stage-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", COMPRESSION).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable]:
    """A ``materialize`` whose tables are removed at the end of the block, for steps that are repeated many times."""
    made: list[str] = []
    try:
        yield lambda df: materialize(df, made)
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

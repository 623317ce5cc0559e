"""Session and scratch-space helpers.

Jobs that write intermediate tables, landing files or streaming checkpoints
put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session with no such setting
gets a fresh temporary folder (tests, laptops); on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows of a large table that one task of a shuffle should read at most, and their size in bytes.
TASK_ROWS = 400_000
TASK_SIZE = "64m"


def build_session(master: str | None = None, app_name: str = "orderlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, no UI).

    Shuffle partitions default to Spark's setting; on a large cluster set
    them high (AQE coalesces small ones towards the 128 MB target and splits
    skewed join partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only locally.

    Uses the `spark.checkpoint.dir` setting, else the folder set with
    SparkContext.setCheckpointDir.  Only a local-mode session with neither
    gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of one job (not created yet)."""
    return f"{checkpoint_root(spark)}/orderlake/{name}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """df materialised in the session's checkpoint folder, its lineage cut.

    The copy is a Parquet table: smaller than the rows of a Spark checkpoint,
    read only in the columns that a job needs, and in pieces of bounded size.
    """
    return stored(df, "checkpoints")


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once to the shared scratch folder and read back.

    This cuts the lineage: later jobs survive lost executors by rereading the
    files, and nothing before them runs again.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_for(rows: DataFrame) -> Iterator[None]:
    """Within this block, jobs shuffle with enough partitions for `rows`, whatever the session's setting.

    A fixed number of partitions lets the largest task grow with the table.
    Adaptive execution joins partitions again that turn out small.
    """
    conf = rows.sparkSession.conf
    old = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    parts = max(int(old["spark.sql.shuffle.partitions"]), -(-rows.count() // TASK_ROWS))
    try:
        for key, value in zip(old, (str(parts), TASK_SIZE)):
            conf.set(key, value)
        yield
    finally:
        for key, value in old.items():
            conf.set(key, value)

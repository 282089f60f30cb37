"""Session-level settings shared by the jobs.

Jobs that write intermediate tables, checkpoints or sinks place them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
real cluster).  Each run takes its own sub-folder, so concurrent runs never
touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session's ``spark.checkpoint.dir`` setting, falling back to
    the directory set with ``SparkContext.setCheckpointDir``.  Raises when
    neither is set: a machine-local temporary folder is not safe on a cluster.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
            "before running jobs that write intermediate tables"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        spark.conf.set(CHECKPOINT_DIR_KEY, fallback)
        value = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/zonefleet/{label}-{uuid.uuid4().hex[:12]}"


def written_once(df, label: str):
    """``df`` as a table written to the shared work folder and read back.

    For an input that a job uses more than once: Spark would run the scan, joins and
    shuffles behind it again for every use.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used between iterations of iterative jobs so plans stay small and a lost
    executor does not replay every earlier iteration.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_work_dir(df.sparkSession) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)

"""Session helpers: a configured SparkSession and the shared working folder.

Jobs that write (published versions, exports, streaming checkpoints) keep their files
under the folder the cluster names in ``spark.checkpoint.dir``. On a local master
with no such setting, a fresh private folder is taken so tests and laptops work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "terrace", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session tuned for the platform's jobs.

    Adaptive execution re-plans joins and coalesces partitions from runtime sizes, and
    skewed joins are split, so hot keys (a service account, a placeholder e-mail) do not
    serialise a stage. Timestamps are zone-less, the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's written tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local master without that
    setting gets a private folder of its own, which is then also set as the checkpoint
    folder so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(_WORK_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_WORK_KEY} to a shared folder before running on {master}")
        root = tempfile.mkdtemp(prefix="terrace-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared working folder."""
    return f"{work_root(spark)}/terrace/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "terrace-checkpoints"))

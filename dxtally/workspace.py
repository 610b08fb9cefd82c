"""Where jobs keep the tables they write.

Jobs write their tables under one shared folder. It is taken, in order, from
the session setting ``dxtally.output.dir``, or from ``spark.checkpoint.dir``
(the folder the cluster shares for checkpoints). Only a local-mode session
with neither setting gets a fresh temporary folder of its own; on a cluster a
missing setting is an error, because a machine-local folder is not visible to
the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "dxtally.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="dxtally-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Return the folder under which jobs write their tables; later applications find them there."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not base:
        base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise ValueError(f"set {OUTPUT_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="dxtally-output-")
        spark.conf.set(OUTPUT_DIR_KEY, base)
    return f"{base.rstrip('/')}/dxtally-tables"


def table_path(spark: SparkSession, name: str) -> str:
    """Path of the job table ``name``."""
    return f"{output_root(spark)}/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``, such as a one-shot stream's checkpoint."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"

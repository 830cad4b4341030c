"""Session helpers: shared work folders for job outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "tidewater"


def shared_root(spark: SparkSession) -> str:
    """The shared folder that every executor can reach: ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system (HDFS, S3, ...).
    Only a local session without the setting gets a fresh local folder, which
    is also registered as the checkpoint folder so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs and checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{PACKAGE_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def ship_executor_code(spark: SparkSession) -> None:
    """Let Python workers run this package's executor-side functions without installing it.

    Window folding, rolling files, the stream state machines and the recording
    callback are pickled by
    value (their code travels with the task), so executors need only
    PySpark, pandas, NumPy and PyArrow.
    """
    from pyspark import cloudpickle

    from tidewater.operators import aggregates
    from tidewater.sources import callback, files
    from tidewater.streaming import split_scan

    for module in (aggregates, callback, files, split_scan):
        cloudpickle.register_pickle_by_value(module)

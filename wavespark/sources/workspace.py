"""Where jobs keep their outputs: under the session's shared checkpoint folder.

On a cluster `spark.checkpoint.dir` names a shared file system folder that
every executor can reach; jobs write their tables, exports and models below
it. The setting is fixed when a session starts, so it belongs on the builder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(source_dir: str) -> str:
    """Stable short key for a source folder, so reruns over it find their earlier output."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Stable output folder of one job over one source folder (reruns reuse it)."""
    return f"{checkpoint_root(spark)}/wavespark/{job}/{dataset_key(source_dir)}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for a single run."""
    return f"{checkpoint_root(spark)}/wavespark/{job}/run-{uuid.uuid4().hex[:12]}"

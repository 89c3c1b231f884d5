"""Where jobs put what they write when the caller names no folder.

On a cluster every output must live in shared storage, so the session's checkpoint
folder (``spark.checkpoint.dir``) is the root. A local session without one gets a
fresh temporary folder, which is only acceptable because local mode is one machine.
Each job run writes under a new sub-folder of its own, so reruns of a job inside
one run touch only what that run made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions without one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticktape-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root (created on first write)."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"

"""Where jobs keep their working data.

Jobs that cut lineage (stable key numbering) or write warehouse snapshots need a folder that every
executor can reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``.
When a local session has none, its own SQL warehouse folder is
used instead and also becomes the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "martwright"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables, making sure checkpoints can be taken."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{purpose}-{uuid.uuid4().hex[:12]}"

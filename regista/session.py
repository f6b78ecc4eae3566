"""Where jobs keep their tables: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs write their tables below it.

    Only a local session without the setting gets a folder of its own (and the setting), since
    a machine-local folder is not reachable from a cluster's executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="regista-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path below the work folder, unique to this call."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

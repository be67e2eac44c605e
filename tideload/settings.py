"""Where a job keeps the tables and staging data it creates.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``; every executor and the driver can reach it, so a
lost executor never takes staged data with it.  Nothing here falls back to a
machine-local temporary folder on a cluster; a ``local[*]`` session without
the setting gets a temporary folder of its own.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staging data and lake tables created by jobs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by every task.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tideload-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (HDFS, object store or a shared mount)"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).strip("_") or "run"
    return f"{shared_root(spark)}/tideload/{safe}-{uuid.uuid4().hex[:12]}"


def new_namespace(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database located under the shared root.

    Lake tables written by one run live in it, so runs never see each other's
    tables and hooks can address targets by their bare names.
    """
    name = re.sub(r"[^a-z0-9_]+", "_", f"{label}_{uuid.uuid4().hex[:10]}".lower())
    location = new_work_dir(spark, label) + "/lake"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name

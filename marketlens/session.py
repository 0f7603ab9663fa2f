"""Where jobs keep intermediate tables, stream checkpoints and staged files.

Everything a job writes for itself goes under the shared folder the cluster
names in ``spark.checkpoint.dir``: a machine-local temporary folder would
vanish with the executor that wrote it.  Each run takes a fresh sub-folder, so
runs never clear or overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder for "
                           "checkpoints and intermediate tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/marketlens/{purpose}-{uuid.uuid4().hex}"

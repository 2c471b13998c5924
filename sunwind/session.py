"""Where jobs put the tables they write for themselves."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that must write an intermediate or result table of their own put it
    under this folder, never on a machine-local temporary path.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/sunwind/{name}-{uuid.uuid4().hex}"

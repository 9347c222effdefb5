"""Where jobs keep intermediate and published tables.

Jobs write to the shared folder named by ``spark.checkpoint.dir`` (the same folder the
cluster uses for checkpoints), so that every executor can read what another one wrote
and a lost executor never takes a table with it. Each job run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints; fails loudly when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of the job called ``name``."""
    return f"{shared_root(spark)}/tripcast/{name}-{uuid.uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A fresh run folder that is removed when the application ends, or sooner by ``remove_folder``."""
    folder = new_run_folder(spark, name)
    _file_system(spark, folder).deleteOnExit(spark._jvm.org.apache.hadoop.fs.Path(folder))
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``new_run_folder`` or ``temporary_folder`` made in this run."""
    _file_system(spark, folder).delete(spark._jvm.org.apache.hadoop.fs.Path(folder), True)


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration())

"""Where jobs keep their state, and file checks that work on any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Every executor and the driver can reach it, unlike a machine-local
    temporary folder, so stored slices and stream progress survive the loss of
    any one machine.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A dataset whose write job committed (it carries the ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` by which the dataset at ``path`` is partitioned, from its folder names."""
    fs, hpath = _fs_path(spark, path)
    names = [entry.getPath().getName() for entry in fs.listStatus(hpath)]
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]

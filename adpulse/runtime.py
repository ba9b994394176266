"""Session-level helpers: checkpoint folder, scratch paths and file-system checks.

Paths are resolved through Hadoop's FileSystem API so they work for any
cluster file system (HDFS, object stores), not only the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as is.  Only a local session may leave it unset, and then
    gets a fresh temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="adpulse-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for a job's own output."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/adpulse/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a completion marker) through the cluster file system."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small text file that appears in ``folder`` only once it is whole."""
    write_marker(spark, f"{folder}/_{name}", text)
    fs, hidden = _fs_and_path(spark, f"{folder}/_{name}")
    _, shown = _fs_and_path(spark, f"{folder}/{name}")
    if not fs.rename(hidden, shown):
        raise OSError(f"cannot publish {folder}/{name}")


def publish_folder(spark: SparkSession, written: str, shown: str) -> None:
    """Move a folder that is complete to the place where others look for it, in one step."""
    fs, source = _fs_and_path(spark, written)
    _, target = _fs_and_path(spark, shown)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot publish {shown}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a marker this library wrote earlier in the same job."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)

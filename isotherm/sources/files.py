"""File-system helpers: qualified paths, overlap checks and scratch folders.

Paths may be local, HDFS or object-store URIs; everything goes through the
Hadoop ``FileSystem`` of the session, so the same code runs on a laptop and
on a cluster. Only metadata operations (list, rename, create an empty file)
run on the driver; rows are always read and written by Spark tasks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, without a trailing slash."""
    _, p = _jvm_path(spark, path)
    return p.toString().rstrip("/")


def url_path(spark: SparkSession, path: str) -> str:
    """The path part of a folder's URI, encoded as in Spark's file metadata, without a trailing slash."""
    return _jvm_path(spark, path)[1].toUri().getRawPath().rstrip("/")


def refuse_overlap(spark: SparkSession, inputs: str | list[str], output: str) -> None:
    """Raise ``ValueError`` when the output folder is, contains or lies in an input.

    Overwriting such a folder would delete the data the job is reading. Input
    patterns such as ``in/*`` are expanded first.
    """
    out = qualified(spark, output) + "/"
    for path in [inputs] if isinstance(inputs, str) else inputs:
        fs, pattern = _jvm_path(spark, path)
        matches = [status.getPath().toString() for status in fs.globStatus(pattern) or []]
        for found in [*matches, pattern.toString()]:
            src = found.rstrip("/") + "/"
            if out.startswith(src) or src.startswith(out):
                raise ValueError(f"output folder {output!r} overlaps input {path!r}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory given to
    ``SparkContext.setCheckpointDir``). When neither is set, a local-mode
    session gets a temporary folder of its own; on a cluster a job that
    needs scratch space fails with a clear message.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder serves every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="isotherm-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint folder, its lineage cut.

    Used where a result must not change between two reads (a sorted layout,
    rows read from a table that is about to be overwritten) and must
    survive the loss of an executor, which a cache would not.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files directly inside a folder, sorted."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of everything directly inside a folder, hidden names included, sorted."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside a folder, sorted."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move one file or folder, raising when the file system refuses."""
    fs, src = _jvm_path(spark, source)
    _, dst = _jvm_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source!r} to {target!r}")


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, replacing one of the same name."""
    fs, p = _jvm_path(spark, path)
    fs.create(p, True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder this run created itself (never user input)."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))

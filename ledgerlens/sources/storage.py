"""Output locations and file-system helpers for jobs.

Jobs write under a shared folder that every executor can reach.  The
folder is the session's ``spark.checkpoint.dir``; a local-mode session
without one gets a fresh temporary folder, while a cluster session
without one is refused.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a folder holds files other than those of an unfinished write."""
    fs, p = _hadoop_fs(spark, path)
    return any(not str(s.getPath().getName()).startswith(("_", ".")) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _hadoop_fs(spark, src)
    _, d = _hadoop_fs(spark, dst)
    return bool(fs.rename(s, d))


def create_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small text file in place in one step, unless there is one; True if this call did.

    Needs a file system on which a rename never replaces a file, as on HDFS, or a local one.
    """
    fs, p = _hadoop_fs(spark, path)
    fs.mkdirs(p.getParent())
    draft = f"{path}.draft-{uuid.uuid4().hex}"
    _, d = _hadoop_fs(spark, draft)
    out = fs.create(d, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.getScheme() == "file":
        try:
            os.link(d.toUri().getPath(), p.toUri().getPath())
            created = True
        except FileExistsError:
            created = False
        fs.delete(d, False)
        return created
    created = not fs.exists(p) and bool(fs.rename(d, p))
    if not created:
        fs.delete(d, False)
    return created


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything in a folder; none if there is no folder."""
    if not exists(spark, path):
        return []
    fs, p = _hadoop_fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current run (staging only)."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    fs, p = _hadoop_fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    # The configured folder itself: a session's own checkpoint folder below it changes every time.
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` over ``source``, under the shared folder."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/ledgerlens/{job}/{key}"


def run_id() -> str:
    """A sortable, unique name for one run's output version."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"

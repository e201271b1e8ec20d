"""Small file-system helpers over Hadoop's FileSystem API.

They work for any Hadoop-compatible path (local, HDFS, object stores) and
only ever touch metadata or tiny files; row data always moves through
Spark's readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly under path (empty if path is absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never an input path)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files under path, recursively (empty if absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return sorted(out)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename src to dst, replacing dst; creates dst's folder."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    if fs.exists(d):
        fs.delete(d, False)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_file(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, False)

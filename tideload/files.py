"""File operations on the cluster's file system (HDFS, object stores, local) through Hadoop's API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly inside ``folder`` (names starting with ``_`` or ``.`` skipped), sorted."""
    fs, p = _fs(spark, folder)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def publish(spark: SparkSession, src: str, folder: str, name: str) -> str:
    """Move a finished file into ``folder`` under ``name`` in one rename, so watchers never see it half-written."""
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)
    dst = spark._jvm.org.apache.hadoop.fs.Path(p, name)
    src_fs, src_p = _fs(spark, src)
    if not src_fs.rename(src_p, dst):
        raise OSError(f"could not move {src} to {dst}")
    return dst.toString()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created for staging in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)

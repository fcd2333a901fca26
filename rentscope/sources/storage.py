"""File-system operations on the cluster's storage (HDFS, object stores or local disk).

They go through the Hadoop ``FileSystem`` of the session's configuration, so the same
code moves a staged snapshot on any storage the cluster mounts. Only metadata and single
header lines are touched here; data is always read and written by Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same however it was written."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (creating the parent of ``dst``); False if ``src`` is absent.

    An existing ``dst`` is never overwritten: both existing means the store is inconsistent,
    and the move fails instead of deleting either copy.
    """
    fs, s = _fs(spark, src)
    if not fs.exists(s):
        return False
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise RuntimeError(f"both {src} and {dst} exist; refusing to overwrite")
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Size and change time of a file or folder (recursive size), or '' if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ""
    st = fs.getFileStatus(p)
    size = fs.getContentSummary(p).getLength()
    return f"{size}:{st.getModificationTime()}"


def list_files(spark: SparkSession, root: str, suffix: str = "") -> list[str]:
    """Data files under ``root`` (recursive), skipping hidden and marker files."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        path = st.getPath()
        name = path.getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out.append(path.toString())
    return sorted(out)


def first_line(spark: SparkSession, path: str, encoding: str = "UTF-8") -> str | None:
    """The first line of a text file (a CSV header); the rest of the file is not read."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        line = reader.readLine()
        return None if line is None else str(line).lstrip("﻿")
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "done") -> None:
    """Create a small marker file at ``path`` (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def publish(spark: SparkSession, staging: str, final: str) -> bool:
    """Make a folder written at ``staging`` visible at ``final`` by one rename.

    If ``final`` already exists (another run published first), the staging copy, which
    this run created, is removed, the existing folder is kept and the answer is False.
    """
    fs, s = _fs(spark, staging)
    _, f = _fs(spark, final)
    if fs.exists(f):
        fs.delete(s, True)
        return False
    fs.mkdirs(f.getParent())
    renamed = fs.rename(s, f)
    # Renaming onto a folder that appeared since the check above moves this one into it.
    _, inside = _fs(spark, f"{final}/{s.getName()}")
    for lost in (inside, s):
        if fs.exists(lost) and fs.exists(f):
            fs.delete(lost, True)
            return False
    if not renamed:
        raise RuntimeError(f"could not publish {staging} as {final}")
    return True


def list_partitions(spark: SparkSession, root: str, depth: int) -> list[dict[str, str]]:
    """Hive-style partition folders ``k1=v1/k2=v2/...`` under ``root``, ``depth`` levels deep.

    A NULL partition value is returned as None."""
    from urllib.parse import unquote
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    level = [(p, {})]
    for _ in range(depth):
        nxt = []
        for path, parts in level:
            for st in fs.listStatus(path):
                name = st.getPath().getName()
                if st.isDirectory() and "=" in name and not name.startswith(("_", ".")):
                    k, v = name.split("=", 1)
                    value = None if v == HIVE_NULL else unquote(v)
                    nxt.append((st.getPath(), {**parts, k: value}))
        level = nxt
    return [parts for _, parts in level]

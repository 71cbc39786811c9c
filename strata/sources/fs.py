"""Small file-system helpers over the Hadoop FileSystem API, so the same
calls work on a local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Data files under a table folder (recursively), skipping markers."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        name = str(it.next().getPath())
        base = name.rsplit("/", 1)[-1]
        if base.endswith(suffix) and not base.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file with ``text``; it appears whole or not at all.

    The text is written beside the target and then renamed, so a crash leaves
    no half-written file under the final name.
    """
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/_draft-{name}-{uuid.uuid4().hex[:8]}"
    fs, p = _fs(spark, draft)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    move(spark, draft, path)


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file, creating the destination folder."""
    fs, s = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"cannot move {src} to {dst}")


def set_mtime(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time (milliseconds since the epoch)."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(epoch_ms), -1)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (callers pass only such folders)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)

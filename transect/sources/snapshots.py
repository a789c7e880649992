"""Saved tables: write a DataFrame as Parquet once, and reload it with its types.

A snapshot folder holds one sub-folder per write attempt; an attempt counts only once Spark has
committed it (its ``_SUCCESS`` marker exists). Nothing is ever deleted or overwritten, so a
failed or concurrent writer can never leave a half-written table behind for readers.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WORK_DIR_CONF = "spark.transect.workDir"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def file_stamp(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of a file, or of every file in a folder, as text.

    A folder's own time is left out: it misses files rewritten in place, and some object stores
    report the current time for it.
    """
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return f"{path}:missing"
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
    return "\n".join(sorted(found)) or f"{path}:empty"


def first_line(spark: SparkSession, uri: str) -> str | None:
    """The first line of a text file, compressed or not; None for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    reader = jvm.java.io.BufferedReader(text)
    try:
        return reader.readLine()
    finally:
        reader.close()


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder that is no further than the file system, or None."""
    fs, jpath = _fs_path(spark, path)
    if fs.getUri().getScheme() != "file" or not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return None
    return fs.makeQualified(jpath).toUri().getPath()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or of all files in a folder."""
    fs, jpath = _fs_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt under a snapshot folder, or None."""
    fs, jpath = _fs_path(spark, folder.rstrip("/") + "/*/_SUCCESS")
    found = fs.globStatus(jpath)
    if not found:
        return None
    parents = sorted(str(st.getPath().getParent().toString()) for st in found)
    return parents[0]


def last_version(spark: SparkSession, folder: str) -> int | None:
    """The largest number among the sub-folders of ``folder`` that hold a committed snapshot, or None."""
    fs, jpath = _fs_path(spark, folder.rstrip("/") + "/*/*/_SUCCESS")
    found = fs.globStatus(jpath) or []
    return max((int(st.getPath().getParent().getParent().getName()) for st in found), default=None)


def save_snapshot(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed attempt under ``folder``; returns the attempt path.

    Most columns hold record ids, which ``zstd`` makes smaller and Spark's default codec does not.
    """
    attempt = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return attempt


def load_snapshot(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Reload the committed snapshot in ``folder`` (optionally with a declared schema)."""
    attempt = committed_attempt(spark, folder)
    if attempt is None:
        raise FileNotFoundError(f"no committed snapshot in {folder}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(attempt)


def snapshot(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    schema: StructType | None = None,
    reuse: bool = True,
) -> DataFrame:
    """Load the committed snapshot in ``folder``, or build, save and load it.

    Reading back the written table cuts the lineage: later steps start from Parquet files in
    the shared folder, not from a recomputation of everything before.
    """
    if reuse and committed_attempt(spark, folder) is not None:
        return load_snapshot(spark, folder, schema)
    attempt = save_snapshot(build(), folder)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(attempt)


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables: ``spark.transect.workDir`` if set, else a folder in the
    cluster's checkpoint directory (``spark.checkpoint.dir``)."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (a folder every executor can reach) or spark.transect.workDir"
            )
        # A single-machine session has no shared folder to find: give it a fresh local one.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transect-"))
        checkpoint = spark.sparkContext.getCheckpointDir()
    return checkpoint.rstrip("/") + "/transect"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's work folder and read back, so that later steps start from
    files instead of recomputing it. Nothing else reads the table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(save_snapshot(df, f"{work_root(spark)}/steps/{name}"))


def write_manifest(df: DataFrame, column: str, folder: str) -> str:
    """Write one text line per row of ``column`` as a new committed attempt under ``folder``."""
    attempt = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.select(column).write.mode("errorifexists").text(attempt)
    return attempt

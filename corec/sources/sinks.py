"""Writers for stage outputs and the versioned basket store.

Writers refuse to overwrite by default, so a rerun into an old folder fails instead of
mixing two runs. Folders are written by Spark's committer: a reader sees a finished
folder (it holds ``_SUCCESS``) or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None,
               compression: str = "none") -> None:
    """Write a one-column ``value`` DataFrame as a text folder, one line per row.

    With ``compression="gzip"`` the files are much smaller; Spark reads them like plain ones.
    """
    writer = lines.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write a DataFrame as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_summary(summary: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write a one-row result as one bare number in a text folder.

    The input is a single aggregate row, so one output file is written; an empty input
    writes an empty folder.
    """
    write_text(summary.select(F.col(column).cast("string").alias("value")).coalesce(1), path, mode)


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders in ``root`` that Spark has committed (they hold ``_SUCCESS``)."""
    fs, folder = _filesystem(spark, root)
    paths = [status.getPath() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return [path.toString() for path in paths if fs.exists(path.suffix("/_SUCCESS"))]


# ---- versioned basket store ----------------------------------------------------------

def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system Spark can reach."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself."""
    fs, hadoop_path = _filesystem(spark, path)
    fs.delete(hadoop_path, True)


def store_versions(spark: SparkSession, store: str) -> list[int]:
    """Finished versions of a store folder, oldest first.

    A store is a folder of ``v=<n>`` sub-folders, each a complete text snapshot; a version
    counts once Spark has committed it (it holds ``_SUCCESS``).
    """
    fs, root = _filesystem(spark, store)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(name[2:]))
    return sorted(versions)


def version_path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/v={version:06d}"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Lines of the newest finished version of a store."""
    versions = store_versions(spark, store)
    if not versions:
        raise FileNotFoundError(f"no finished version in store {store}")
    return spark.read.text(version_path(store, versions[-1]))


def write_store_version(spark: SparkSession, lines: DataFrame, store: str) -> str:
    """Write lines as the next version of a store and return its path.

    Earlier versions stay in place; readers switch to the new one only when it is complete,
    so the replacement is all or nothing.
    """
    versions = store_versions(spark, store)
    path = version_path(store, (versions[-1] + 1) if versions else 1)
    write_text(lines, path)
    return path


# ---- snapshots of a table that streams keep current ----------------------------------

def newest_snapshot(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """(batches covered, path) of the finished snapshot that covers most; (0, None) if none.

    A snapshot is a folder ``upto=<batches>-<unique id>``. It counts once Spark has committed
    it, and one left half-written by a lost run is never touched again.
    """
    fs, folder = _filesystem(spark, root)
    found = [(0, None)]
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        path = status.getPath()
        name = path.getName()
        if name.startswith("upto=") and fs.exists(path.suffix("/_SUCCESS")):
            found.append((int(name[5:].split("-")[0]), path.toString()))
    return max(found, key=lambda snapshot: snapshot[0])


def write_snapshot(df: DataFrame, root: str, batches: int) -> None:
    """Write a table as the snapshot that covers the first ``batches`` batches."""
    write_table(df, f"{root}/upto={batches}-{uuid.uuid4().hex[:8]}")

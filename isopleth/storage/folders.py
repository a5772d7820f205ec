"""Manage work folders on storage shared by all executors, and stage data to truncate lineage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Force the ``_SUCCESS`` marker that ``is_complete`` checks for, since a cluster may disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TRACKED_STAGED_DFS: ContextVar[list[DataFrame]] = ContextVar("staged")
# Folders created by this process. The library never deletes any others.
_OWNED_FOLDERS: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder. A cluster refuses a
    ``file:`` path, unless ``spark.isopleth.sharedMount`` says that every machine mounts it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        is_local = sc.master.startswith("local")
        is_shared_mount = (
            spark.conf.get("spark.isopleth.sharedMount", "false") == "true"
        )
        if root.startswith("file:") and not (is_local or is_shared_mount):
            raise RuntimeError(f"spark.checkpoint.dir is local to one machine: {root}")
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    root = tempfile.mkdtemp(prefix="isopleth-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/isopleth/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table on shared storage.

    Unlike a checkpoint, this gives the optimizer accurate size statistics, so joins broadcast the
    table exactly when it is small enough and size estimates do not compound across loop iterations.
    The table is written to a new folder, which is deleted when the application exits.
    """
    spark = df.sparkSession
    folder = work_folder(spark, label)
    df.write.parquet(folder)
    path, filesystem = _get_path_and_filesystem(spark, folder)
    filesystem.deleteOnExit(path)
    staged_df = spark.read.schema(df.schema).parquet(folder)
    _STAGED_PATHS[staged_df] = folder
    _TRACKED_STAGED_DFS.get([]).append(staged_df)
    return staged_df


@contextmanager
def staged_tables() -> Iterator[list[DataFrame]]:
    """Track the DataFrames that this thread stages within the block, for later cleanup."""
    token = _TRACKED_STAGED_DFS.set(staged_dfs := [])
    try:
        yield staged_dfs
    finally:
        _TRACKED_STAGED_DFS.reset(token)


def discard(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``stage``. It cannot be read again."""
    path, filesystem = _get_path_and_filesystem(
        staged_df.sparkSession, _STAGED_PATHS[staged_df]
    )
    filesystem.delete(path, True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from a completed Spark write."""
    marker, filesystem = _get_path_and_filesystem(spark, f"{folder}/_SUCCESS")
    return filesystem.exists(marker)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    path, filesystem = _get_path_and_filesystem(spark, folder)
    if not filesystem.exists(path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(path)]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern, relative to that folder."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    path, filesystem = _get_path_and_filesystem(spark, f"{escaped_folder}/{pattern}")
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.globStatus(path)
    )
    depth = pattern.count("/") + 1
    return ["/".join(entry.toString().split("/")[-depth:]) for entry in matches or ()]


def mark_owned(folder: str) -> None:
    """Register a folder as written by this process, allowing ``retire`` to delete it later."""
    _OWNED_FOLDERS.add(folder)


def retire(spark: SparkSession, folder: str, subpath: str = "") -> None:
    """Delete a folder, or a subpath within it, only if this process owns the folder."""
    if folder in _OWNED_FOLDERS:
        path, filesystem = _get_path_and_filesystem(spark, f"{folder}/{subpath}")
        filesystem.delete(path, True)
        if not subpath:
            _OWNED_FOLDERS.discard(folder)


class Draft:
    """A new version of the folder ``target``, staged in the sibling folder ``path``.

    Readers see the old version until ``publish``, so a failed write loses no data. A replaced
    version from an earlier run is kept under ``_replaced``, which Spark's readers skip.
    """

    def __init__(self, spark: SparkSession, target: str):
        parent, _, name = target.rstrip("/").rpartition("/")
        version = f"{name.replace('=', '-')}-{uuid.uuid4().hex}"
        self._spark, self.target = spark, target
        self.path = f"{parent}/_draft-{version}"
        self._replaced = f"{parent}/_replaced/{version}"
        path, filesystem = _get_path_and_filesystem(spark, self.path)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)

    def publish(self) -> None:
        """Replace the target with the draft and write a new ``_SUCCESS`` marker."""
        target, filesystem = _get_path_and_filesystem(self._spark, self.target)
        if filesystem.exists(target):
            self._move(self.target, self._replaced)
            if self.target in _OWNED_FOLDERS:
                mark_owned(self._replaced)
        self._move(self.path, self.target)
        filesystem.create(
            _get_path_and_filesystem(self._spark, f"{self.target}/_SUCCESS")[0]
        ).close()
        mark_owned(self.target)
        retire(self._spark, self._replaced)

    def _move(self, source: str, destination: str) -> None:
        path, filesystem = _get_path_and_filesystem(self._spark, destination)
        filesystem.mkdirs(path.getParent())
        if not filesystem.rename(
            _get_path_and_filesystem(self._spark, source)[0], path
        ):
            raise OSError(f"could not move {source} to {destination}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, resolved using Spark's Hadoop configuration."""
    path, filesystem = _get_path_and_filesystem(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _get_path_and_filesystem(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())

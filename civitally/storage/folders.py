"""Hadoop file system helpers for operations that the DataFrame API does not cover."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MOVES_AT_ONCE = 8


def _get_hadoop_fs_class(spark: SparkSession, name: str):
    """Return a JVM class from the ``org.apache.hadoop.fs`` package."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, location: str):
    path = _get_hadoop_fs_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file in bytes."""
    file_system, path = _resolve(spark, location)
    return file_system.getFileStatus(path).getLen()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the folder if it is missing, and return its location."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)
    return location


def literal(location: str) -> str:
    """Escape glob characters so that Hadoop and Spark treat the location literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the non-empty files that match a glob pattern, as paths relative to ``folder``."""
    file_system, path = _resolve(spark, f"{literal(folder)}/{pattern}")
    files = [
        entry
        for entry in file_system.globStatus(path)
        if entry.isFile() and entry.getLen()
    ]
    depth = pattern.count("/") + 1
    return ["/".join(file.getPath().toString().split("/")[-depth:]) for file in files]


def hidden_files(spark: SparkSession, folder: str, recursive: bool) -> list[str]:
    """List files whose names start with ``_`` or ``.``, excluding checksums and empty markers."""
    names, parent_glob = [], ""
    while True:
        names += matching(spark, folder, f"{parent_glob}[_.]*")
        file_system, child_glob = _resolve(
            spark, f"{literal(folder)}/{parent_glob}[^_.]*/*"
        )
        if not recursive or not len(file_system.globStatus(child_glob)):
            return [name for name in names if not name.endswith((".crc", "_SUCCESS"))]
        parent_glob += "[^_.]*/"


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    copy_args = *_resolve(spark, source), *_resolve(spark, target)
    _get_hadoop_fs_class(spark, "FileUtil").copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def move_files(spark: SparkSession, moves: Mapping[str, str]) -> None:
    """Move files within one file system, overwriting existing targets.

    The moves run in parallel because object stores implement a rename as a copy.
    """
    if not moves:
        return
    file_system, _ = _resolve(spark, next(iter(moves)))
    make_path = _get_hadoop_fs_class(spark, "Path")
    rename = _get_hadoop_fs_class(spark, "FileUtil").rename
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    is_local = file_system.getScheme() == "file"

    def move_file(source: str, target: str) -> None:
        # Local files have a checksum sidecar, which an overwriting rename would leave stale.
        new_crc, old_crc = (
            "{0}/.{2}.crc".format(*path.rpartition("/")) for path in (source, target)
        )
        if is_local and all(
            file_system.exists(make_path(crc)) for crc in (old_crc, new_crc)
        ):
            rename(file_system, make_path(new_crc), make_path(old_crc), rename_options)
        rename(file_system, make_path(source), make_path(target), rename_options)

    for parent in {target.rpartition("/")[0] for target in moves.values()}:
        file_system.mkdirs(make_path(parent))
    with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
        list(pool.map(move_file, moves, moves.values()))


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TempFolder:
    """A new, uniquely named temporary folder that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        self.location = make_folder(spark, f"{parent.rstrip('/')}/{self.name}")
        self._file_system, self._path = _resolve(spark, self.location)

    def remove(self) -> None:
        """Remove the folder now."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application ends."""
        self._file_system.deleteOnExit(self._path)

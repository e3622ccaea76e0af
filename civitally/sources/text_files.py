"""Read plain or gzipped text files as blocks of numbered lines, and write rows as text files."""

from __future__ import annotations

import fnmatch
import itertools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    url_decode,
    url_encode,
)

from civitally.storage import folders
from civitally.storage.scratch import create_scratch_folder

# Prefix for copies of hidden files, since Spark skips names starting with a dot or an underscore.
_VISIBLE_COPY_PREFIX = "copy-of-"

# Matches a URI's scheme and authority, which Spark does not format consistently.
_URI_ORIGIN_PATTERN = r"\A[^/]*:(//[^/]*)?"


class Block(NamedTuple):
    """Consecutive lines of a file, numbered from ``first_id``. A file's first line has ID 0."""

    file_name: str
    first_id: int
    lines: pa.Array


class TextFiles:
    """Reader for the UTF-8 files in a folder whose names match a case-insensitive glob.

    File names are relative to the folder. Spark's readers skip files whose names start with a dot
    or an underscore, so those are read from copies in the shared folder. Subfolders with such names
    are treated as other programs' working directories and skipped.

    Raises:
        FileNotFoundError: if the folder does not exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str = "*",
        recursive: bool = False,
    ) -> None:
        if not folders.exists(spark, folder):
            raise FileNotFoundError(f"There is no folder {folder}")
        self.spark, self._recursive = spark, recursive
        self._glob = re.sub(
            "[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", pattern.lower()
        )
        self._roots = [folders.qualify_path(spark, folder)]
        for name in folders.hidden_files(spark, self._roots[0], recursive):
            parent, slash, basename = name.rpartition("/")
            if fnmatch.fnmatchcase(basename, self._glob):
                if len(self._roots) == 1:
                    copy_folder = create_scratch_folder(spark, "hidden_files").location
                    self._roots.append(folders.qualify_path(spark, copy_folder))
                copy_path = (
                    f"{self._roots[1]}/{parent}{slash}{_VISIBLE_COPY_PREFIX}{basename}"
                )
                folders.copy_file(spark, f"{self._roots[0]}/{name}", copy_path)

    def sizes(self) -> DataFrame:
        """Return the ``size`` and ``is_gzipped`` flag of each non-empty file."""
        files_df = self._load("binaryFile")
        return files_df.selectExpr(
            "length AS size", "endswith(path, '.gz') AS is_gzipped"
        )

    def map_blocks(
        self, func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks. Lines are split on line feeds only."""
        roots = [_strip_uri_origin(root) for root in self._roots]
        lines_df = self._load("text").select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            make_valid_utf8("value"),
        )
        return lines_df.mapInArrow(
            lambda batches: func(_iter_blocks(batches, roots)), schema
        )

    def _load(self, file_format: str) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": self._glob,
            "lineSep": "\n",
        }
        df = self.spark.read.load(
            list(map(folders.literal, self._roots)), file_format, **options
        )
        if self._recursive:
            return df
        roots = [_strip_uri_origin(root) for root in self._roots]
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        return df.filter(
            regexp_extract(path, rf"(?s){_URI_ORIGIN_PATTERN}(.*)/", 2).isin(roots)
        )


def write_files(lines_df: DataFrame, folder: str, compress: bool) -> int:
    """Write ``line_text`` to one file per ``path``, ordered by ``line_id``; return the file count.

    All rows of a path must be in one partition. Files are staged and renamed only after all have
    been written, overwriting any existing files with the same names.

    Raises:
        ValueError: if a path does not name a file in or below the folder.
    """

    def get_destination(staged_path: str) -> str:
        path = unquote_plus(unquote(staged_path.split("/")[1].removeprefix("path=")))
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} does not name a file in {folder}")
        return f"{folder}/{path}"

    spark = lines_df.sparkSession
    staging = folders.TempFolder(spark, folder, ".writing")
    try:
        (
            lines_df.withColumn("path", url_encode("path"))
            .sortWithinPartitions("path", "line_id")
            .select("path", "line_text")
            .write.partitionBy("path")
            .option("maxRecordsPerFile", 0)
            .text(
                f"{staging.location}/files", compression="gzip" if compress else "none"
            )
        )
        written = folders.matching(spark, staging.location, "files/*/part-*")
        folders.move_files(
            spark, {f"{staging.location}/{f}": get_destination(f) for f in written}
        )
        return len(written)
    finally:
        staging.remove()


def _strip_uri_origin(location: str) -> str:
    return re.sub(_URI_ORIGIN_PATTERN, "", location)


def _get_relative_file_name(uri: str, roots: list[str]) -> str:
    path = _strip_uri_origin(unquote(uri))
    if len(roots) == 1 or not path.startswith(f"{roots[1]}/"):
        return path.removeprefix(f"{roots[0]}/")
    parent, slash, basename = path.removeprefix(f"{roots[1]}/").rpartition("/")
    return parent + slash + basename.removeprefix(_VISIBLE_COPY_PREFIX)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], roots: list[str]
) -> Iterator[Block]:
    """Slice batches at input split boundaries, basing line IDs on the split's byte offset."""
    split, next_id = None, 0
    for uris, offsets, lines in (batch.columns for batch in batches if len(batch)):
        is_boundary = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (uris, offsets))
        )
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(is_boundary) + 1, len(lines)]
        ):
            uri = uris[start].as_py()
            offset = offsets[start].as_py()
            if (uri, offset) != split:
                split = (uri, offset)
                next_id = offset + (offset > 0)
            yield Block(
                _get_relative_file_name(uri, roots),
                next_id,
                lines[start:end].cast(pa.string()),
            )
            next_id += int(end - start)

"""Read and write CSV files as DataFrames with one unparsed record per row.

Loading, quarantining and sharding all need each record's exact text, which Spark's CSV source does
not provide: it drops empty records, cannot split files with multiline fields, and merges the valid
records after a stray quote into one. Instead, files are scanned once with the text source, and
multiline records are reassembled in the same task. Validation and parsing happen later in Spark.

A task that starts in the middle of a large uncompressed file cannot know whether it is inside
quotes, so it frames its blocks of lines for both cases. The quote state is then propagated through
the file using one summary row per block, and only lines of records that span blocks are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    expr,
    left,
    length,
    sort_array,
    struct,
    substring_index,
    when,
)

from civitally import schemas
from civitally.functions.csv_records import (
    CLOSING_LINE,
    breaks_record_boundaries,
    has_unpaired_quote,
    is_well_quoted,
)
from civitally.operators.joins import broadcast_if_small
from civitally.sources.framing import (
    FramedRecords,
    FragmentRole,
    frame_block,
    frame_file,
)
from civitally.sources.text_files import Block, TextFiles, write_files
from civitally.storage.scratch import materialize

_GZIP_BYTES_PER_TASK = 32 << 20

# Maps a block's head and tail fragments to the ID of the block where their record starts.
_CROSSING = pa.schema(
    {
        "file_name": pa.string(),
        "block": pa.int64(),
        "head_of": pa.int64(),
        "tail_of": pa.int64(),
    }
)


def read_records(
    spark: SparkSession, folder: str, pattern: str = "*", recursive: bool = False
) -> DataFrame:
    """Read one row per record from UTF-8 files whose names match ``pattern``, ignoring case.

    ``file_name`` is relative to the folder. ``line_id`` is 0 for the header and increases
    monotonically. The records do not depend on how Spark splits the files. Gzipped files are not
    splittable, so the result is repartitioned if any of them is large.

    Raises:
        FileNotFoundError: if the folder does not exist.
    """
    files = TextFiles(spark, folder, pattern, recursive)
    size_exprs = [
        "sum(size)",
        "max(if(is_gzipped, size, 0))",
        "max(if(is_gzipped, 0, size))",
    ]
    total_bytes, max_gzip_bytes, max_plain_bytes = (
        files.sizes().selectExpr(*size_exprs).first()
    )
    if total_bytes is None:
        return spark.createDataFrame([], schemas.FILE_RECORDS).limit(0)
    if max_plain_bytes <= _get_min_split_bytes(spark, total_bytes):
        records = files.map_blocks(_frame_files, schemas.FILE_RECORDS)
    else:
        records = _read_split_records(files)

    text = col("line_text")
    cores = spark.sparkContext.defaultParallelism
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    records = records.withColumn("line_text", stripped_text)
    if max_gzip_bytes <= max(_GZIP_BYTES_PER_TASK, 1.5 * total_bytes / cores):
        return records
    return records.repartition(
        max(cores, total_bytes // _GZIP_BYTES_PER_TASK), "file_name", "line_id"
    )


def read_lines(files: TextFiles) -> DataFrame:
    """Read one row per unmodified line, using the ``FILE_RECORDS`` schema."""

    def number_lines(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for name, first_id, lines in blocks:
            yield pa.record_batch(
                _build_record_columns(
                    name, first_id, FramedRecords(np.arange(len(lines)), lines)
                )
            )

    return files.map_blocks(number_lines, schemas.FILE_RECORDS)


def write_records(records: DataFrame, folder: str, compress: bool = False) -> None:
    """Write records to a single file per ``file_name``, optionally gzipped.

    Corrupt records are written unchanged unless they would make record boundaries ambiguous. Those
    are written as empty records, which are still invalid and preserve record numbering.
    """
    record = col("line_text")
    closes_quote = substring_index(record, "\n", 1).rlike(rf"\A{CLOSING_LINE}\z")
    # A stray opening quote is harmless unless the first line of a valid record could close it.
    closing_records = records.filter(
        record.contains("\n") & closes_quote & is_well_quoted(record)
    )
    is_ambiguous = (
        record.rlike("[\r\n]")
        | closes_quote
        | (closing_records.groupBy().count().scalar() > 0)
    )
    text = when(breaks_record_boundaries(record) & is_ambiguous, "").otherwise(record)
    lines = records.select(
        col("file_name").alias("path"), "line_id", text.alias("line_text")
    )
    write_files(lines.repartition("path"), folder, compress)


def _get_min_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the size up to which Spark will not split a file in a scan of ``total_bytes``."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    num_partitions = spark.sparkContext.defaultParallelism
    for key in (
        "spark.sql.leafNodeDefaultParallelism",
        "spark.sql.files.minPartitionNum",
    ):
        num_partitions = int(spark.conf.get(key, None) or num_partitions)
    bytes_per_partition = max(
        sql_conf.filesOpenCostInBytes(), total_bytes // num_partitions
    )
    return min(sql_conf.filesMaxPartitionBytes(), bytes_per_partition)


def _build_record_columns(file_name: str, first_id: int, framed: FramedRecords) -> dict:
    names = pa.repeat(file_name, len(framed.texts))
    return {
        "line_id": first_id + framed.starts,
        "file_name": names,
        "line_text": framed.texts,
    }


def _frame_files(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for name, file_blocks in itertools.groupby(blocks, lambda block: block.file_name):
        if (first := next(file_blocks)).first_id:
            raise RuntimeError(
                f"{name} was split, as the split size changed after it was listed"
            )
        for framed in frame_file(
            block.lines for block in itertools.chain([first], file_blocks)
        ):
            if len(framed.texts):
                yield pa.record_batch(_build_record_columns(name, 0, framed))


def _frame_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for name, first_id, lines in blocks:
        framed, outside, inside = frame_block(lines)
        roles = {
            "block": pa.repeat(first_id, len(inside)),
            "outside": outside,
            "inside": inside,
        }
        yield pa.record_batch(_build_record_columns(name, first_id, framed) | roles)


def _read_split_records(files: TextFiles) -> DataFrame:
    """Read records from files that are split across multiple tasks."""
    schema = f"{schemas.FILE_RECORDS}, block bigint, outside tinyint, inside tinyint"
    fragments = materialize(files.map_blocks(_frame_blocks, schema))
    is_head = col("inside") == FragmentRole.HEAD.value
    block_links = (
        fragments.groupBy("file_name", "block")
        .agg(
            bool_or(is_head).alias("goes_on"),
            bool_or(when(is_head, has_unpaired_quote(col("line_text")))).alias(
                "closes"
            ),
            bool_or(col("outside") == FragmentRole.TAIL.value).alias("opens"),
            bool_or(col("inside") == FragmentRole.TAIL.value).alias("reopens"),
        )
        .groupBy("file_name")
        .applyInArrow(
            _propagate_quote_state,
            "file_name string, block bigint, head_of bigint, tail_of bigint",
        )
    )
    start_block = f"CASE role WHEN {FragmentRole.HEAD:d} THEN head_of WHEN {FragmentRole.TAIL:d} THEN tail_of END"
    resolved = (
        fragments.join(broadcast_if_small(block_links), ["file_name", "block"], "left")
        .withColumn("role", expr("if(head_of IS NULL, outside, inside)"))
        .filter("role IS NOT NULL")
        .withColumn("part_of", expr(start_block))
    )
    lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    reassembled = (
        resolved.filter("part_of IS NOT NULL")
        .groupBy("file_name", "part_of")
        .agg(
            F.min("line_id").alias("line_id"),
            array_join(lines, "\n").alias("line_text"),
        )
    )
    columns = schemas.column_names(schemas.FILE_RECORDS)
    return (
        resolved.filter("part_of IS NULL")
        .select(columns)
        .union(reassembled.select(columns))
    )


def _propagate_quote_state(summaries: pa.Table) -> pa.Table:
    """Propagate quote state through a file's block summaries to link blocks that share a record."""
    linked_blocks, pending = {}, []
    for block in summaries.sort_by("block").to_pylist():
        is_continuation = bool(pending and block["goes_on"])
        if is_continuation:
            pending.append(block)
            if not block["closes"]:
                continue
            pending[0]["tail_of"] = pending[0]["block"]
            for continuation in pending[1:]:
                continuation["head_of"] = pending[0]["block"]
            linked_blocks |= {summary["block"]: summary for summary in pending}
        pending = [block] if block["reopens" if is_continuation else "opens"] else []
    return pa.Table.from_pylist(list(linked_blocks.values()), _CROSSING)

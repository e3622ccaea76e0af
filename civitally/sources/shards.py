"""Split large CSV files into ordered shards, each a CSV file with the source file's header.

Shards are stored as ``source=<file>/part_01.csv`` and so on. All records are written unchanged,
including corrupt ones. Because stray quotes make record boundaries ambiguous, the hidden
``_irregular_lines`` table maps lines to records for the affected shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    url_decode,
    url_encode,
)

from civitally.functions.csv_records import breaks_record_boundaries
from civitally.functions.text import shard_file_name
from civitally.operators.joins import broadcast_if_small
from civitally.operators.ordered import number_rows, running_total
from civitally.sources.csv_export import row_number_in_file
from civitally.sources.record_files import read_lines, read_records
from civitally.sources.text_files import TextFiles, write_files
from civitally.storage.scratch import materialize, create_small_dataframe

DEFAULT_SHARDS = 40

_IRREGULAR_LINES = "_irregular_lines"
_IRREGULAR_SCHEMA = "file_name string, line_number bigint, record_id bigint"
_SHARD_FILE_PATTERN = "part_*.csv*"

# Shards with fewer records than this do not justify a dedicated write task.
_RECORDS_PER_WRITER = 100_000


def plan_shards(records: DataFrame, max_shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Compute ``data_records``, ``shard_size`` and the shard start IDs (``first_ids``) per file.

    Each file is split into at most ``max_shards`` contiguous ranges of equal size, though the last
    may be smaller. Only the IDs are numbered, so the record text is not read.
    """
    if max_shards < 1:
        raise ValueError("shards must be at least 1")
    return (
        number_rows(
            records.select("file_name", "line_id"), ["file_name"], "line_id", "position"
        )
        .withColumn("data_records", expr("group_rows - 1"))
        .withColumn(
            "shard_size", expr(f"(data_records + {max_shards - 1}) div {max_shards}")
        )
        .filter("position = 1 OR try_mod(position - 2, shard_size) = 0")
        .groupBy("file_name", "data_records", "shard_size")
        .agg(expr("collect_list(line_id) FILTER (WHERE position > 1) AS first_ids"))
    )


def write_shards(
    records: DataFrame, plan: DataFrame, folder: str, compress: bool = False
) -> int:
    """Write one file per shard in ``plan`` and return the number of files written.

    Files get their final names only after all are fully written. Existing shards with the same name
    are overwritten.
    """
    spark = records.sparkSession
    num_shards, num_records = plan.selectExpr(
        "sum(size(first_ids))", "sum(data_records)"
    ).first()
    max_writers = max(
        spark.sparkContext.defaultParallelism, (num_records or 0) // _RECORDS_PER_WRITER
    )
    sharded = _assign_shards(records, plan, ".gz" if compress else "")
    _irregular_lines(sharded).write.parquet(
        f"{folder}/{_IRREGULAR_LINES}", mode="overwrite"
    )
    # Give each file's shards consecutive partition IDs to distribute them evenly across writers.
    partition_id = pmod(F.hash("file_name"), lit(1 << 30)) + col("number")
    partitioned = sharded.repartitionById(
        min(num_shards or 1, max_writers), partition_id
    )
    return write_files(partitioned, folder, compress)


def get_source_file_name(shard_path: Column) -> Column:
    """Extract the source file name from a shard's path relative to the shard folder."""
    return url_decode(regexp_extract(shard_path, "^source=(.*)/", 1))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data records in a shard folder with their source file, shard name and row number."""
    records = read_records(spark, folder, _SHARD_FILE_PATTERN, recursive=True)
    line_index = spark.read.schema(_IRREGULAR_SCHEMA).parquet(
        f"{folder}/{_IRREGULAR_LINES}"
    )
    if not line_index.isEmpty():
        irregular_files = broadcast_if_small(line_index.select("file_name").distinct())
        lines = read_lines(
            TextFiles(spark, folder, _SHARD_FILE_PATTERN, recursive=True)
        )
        rebuilt = _reassemble_records(
            materialize(lines.join(irregular_files, "file_name", "left_semi")),
            line_index,
        )
        records = records.join(irregular_files, "file_name", "left_anti").unionByName(
            rebuilt
        )
    return row_number_in_file(materialize(records)).select(
        get_source_file_name(col("file_name")).alias("file_name"),
        substring_index("file_name", "/", -1).alias("shard_name"),
        col("row_number_in_file").alias("row_in_shard"),
        "line_text",
    )


def _assign_shards(records: DataFrame, plan: DataFrame, suffix: str) -> DataFrame:
    """Add each record's shard ``number`` and ``path``, copying a file's header to every shard."""
    shard_numbers = "if(number = 0, sequence(1, size(first_ids)), array(number))"
    source = url_encode("file_name")
    name = shard_file_name(col("number"))
    return (
        records.join(plan.filter("size(first_ids) > 0"), "file_name")
        .withColumn(
            "number", expr("size(filter(first_ids, first -> first <= line_id))")
        )
        .withColumn("number", explode(expr(shard_numbers)))
        .withColumn("path", concat(lit("source="), source, lit("/"), name, lit(suffix)))
        .select("file_name", "number", "path", "line_id", "line_text")
    )


def _irregular_lines(sharded: DataFrame) -> DataFrame:
    """Build a line-to-record index for the shards that contain stray quotes."""
    irregular_files = sharded.filter(breaks_record_boundaries(col("line_text"))).select(
        "path"
    )
    if irregular_files.isEmpty():
        return create_small_dataframe(sharded.sparkSession, [], _IRREGULAR_SCHEMA)
    records = sharded.join(
        broadcast_if_small(irregular_files.distinct()), "path", "left_semi"
    ).selectExpr("path", "line_id", r"regexp_count(line_text, '\n') + 1 AS lines")
    return running_total(records, ["path"], "line_id", col("lines")).selectExpr(
        "path AS file_name",
        "explode(sequence(running_total - lines + 1, running_total)) AS line_number",
        "line_id AS record_id",
    )


def _reassemble_records(lines: DataFrame, line_index: DataFrame) -> DataFrame:
    """Reassemble lines into their original records using the ``_irregular_lines`` index."""
    sorted_lines = sort_array(collect_list(struct("line_number", "line_text")))
    return (
        number_rows(lines, ["file_name"], "line_id", "line_number")
        .join(line_index, ["file_name", "line_number"])
        .groupBy("file_name", col("record_id").alias("line_id"))
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )

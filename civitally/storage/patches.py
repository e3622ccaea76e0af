"""Copy-on-write upserts that rewrite only the affected files of a table, each once.

Rewritten files are staged and then replace the originals with one rename each. No rows go missing
during the commit, and any moves left pending after an interruption can safely be retried.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    pmod,
    substring_index,
    xxhash64,
)

from civitally.operators.joins import KeySet
from civitally.storage import folders
from civitally.storage.scratch import create_small_dataframe
from civitally.storage.tables import NULL_PARTITION, Table

# A file below this size that is already being rewritten can also receive its partition's new rows.
_SMALL_FILE_BYTES = 32 << 20

# Size tasks by row count: each sorts its output, and compressed size is a poor proxy for sort cost.
ROWS_PER_TASK = 500_000

_SPLIT_SETTING = "spark.sql.files.minPartitionNum"


class _TaskRange(NamedTuple):
    """The contiguous range of write tasks assigned to one target file."""

    target: str
    first_task: int
    tasks: int


def stage_patch(
    table: Table,
    stored: DataFrame,
    keys: KeySet,
    updates_df: DataFrame,
    staging_dir: str,
) -> dict[str, str]:
    """Stage files in which ``updates_df`` replaces the ``stored`` rows matching ``keys``.

    Both DataFrames must include their partition columns. Returns a mapping from each staged file
    path to its destination path, relative to the table directory.
    """
    spark = stored.sparkSession
    key_columns = keys.columns
    updates_df = updates_df.select(
        *[col(field.name).cast(field.dataType) for field in stored.schema]
    )
    relative_path = substring_index("_metadata.file_path", "/", -len(table.layout) - 1)
    with_metadata_df = stored.select(
        "*", relative_path.alias("target"), "_metadata.file_size", "_metadata.row_index"
    )
    affected_files_df = keys.matching(with_metadata_df).select("file_size", "target")
    affected_files = sorted(affected_files_df.distinct().collect(), reverse=True)
    target_by_partition = {
        _get_parent_folder(file): file
        for size, file in affected_files
        if size < _SMALL_FILE_BYTES
    }

    file_list_sql = ", ".join(f"'{file}'" for _, file in affected_files)
    existing_df = with_metadata_df.filter(
        f"target IN ({file_list_sql})" if affected_files else "false"
    ).drop("file_size")
    sort_columns = [table.dated_by] if table.dated_by else []
    # The target is a constant for unpartitioned tables. Wrapping it in a generator (explode)
    # ensures the join on it is still planned as a hash join.
    target_col = explode(array(_get_target_file(table, target_by_partition)))
    new_df = updates_df.select(
        "*",
        target_col.alias("target"),
        xxhash64(*key_columns, *sort_columns).alias("row_index"),
    )
    row_counts = sorted(
        existing_df.unionByName(new_df).groupBy("target").count().collect()
    )
    task_ranges = _allocate_tasks(row_counts, spark.sparkContext.defaultParallelism)
    patched_df = (
        keys.others(_with_task(existing_df, task_ranges))
        .unionByName(_with_task(new_df, task_ranges))
        .repartitionById(
            max(
                (
                    task_range.first_task + task_range.tasks
                    for task_range in task_ranges
                ),
                default=1,
            ),
            "task",
        )
        .select(*table.columns, "target")
        .sortWithinPartitions("target", *sort_columns)
    )
    with _scan_parallelism(
        spark, math.ceil(sum(row_count for _, row_count in row_counts) / ROWS_PER_TASK)
    ):
        patched_df.write.partitionBy("target").parquet(f"{staging_dir}/rows")

    moves = {}
    staged_files = sorted(folders.matching(spark, f"{staging_dir}/rows", "*/*.parquet"))
    for folder, folder_files in itertools.groupby(staged_files, _get_parent_folder):
        target = task_ranges[
            int(folder.removeprefix("target=").removesuffix("/"))
        ].target
        for index, file in enumerate(folder_files):
            sibling_path = _get_parent_folder(target) + file.removeprefix(folder)
            replaces_target = index == 0 and target.endswith(".parquet")
            moves[f"{staging_dir}/rows/{file}"] = (
                target if replaces_target else sibling_path
            )
    emptied_files = sorted({file for _, file in affected_files} - set(moves.values()))
    staged_empty_files = _stage_empty_files(
        updates_df.select(table.columns), staging_dir, len(emptied_files)
    )
    return moves | dict(zip(staged_empty_files, emptied_files))


def _allocate_tasks(
    row_counts: Sequence[tuple[str, int]], cores: int
) -> list[_TaskRange]:
    """Bin-pack files into tasks by row count, splitting only those above ``ROWS_PER_TASK``."""
    capacity = min(ROWS_PER_TASK, sum(row_count for _, row_count in row_counts) / cores)
    task_ranges = []
    last_task = -1
    remaining_capacity = 0
    for target, row_count in row_counts:
        num_tasks = math.ceil(row_count / ROWS_PER_TASK)
        if row_count > remaining_capacity:
            last_task = last_task + num_tasks
            remaining_capacity = capacity
        remaining_capacity -= row_count
        task_ranges.append(_TaskRange(target, last_task - num_tasks + 1, num_tasks))
    return task_ranges


@contextmanager
def _scan_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily raise the suggested minimum number of scan partitions to ``tasks``, if lower.

    A map task feeding a wide shuffle buffers all of its input, and a default-sized split can
    contain millions of compressed rows.
    """
    previous_value = spark.conf.get(_SPLIT_SETTING, None)
    if tasks <= int(previous_value or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, str(tasks))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SPLIT_SETTING)
        else:
            spark.conf.set(_SPLIT_SETTING, previous_value)


def _with_task(rows: DataFrame, task_ranges: Sequence[_TaskRange]) -> DataFrame:
    """Add a ``task`` column and replace each ``target`` path with its index in ``task_ranges``."""
    schema = "number int, target string, first_task int, tasks int"
    ranges_df = create_small_dataframe(
        rows.sparkSession,
        [(i, *task_range) for i, task_range in enumerate(task_ranges)],
        schema,
    )
    task_id = ranges_df["first_task"] + pmod("row_index", ranges_df["tasks"]).cast(
        "int"
    )
    return rows.join(broadcast(ranges_df), "target").select(
        *[rows[name] for name in rows.drop("target", "row_index").columns],
        ranges_df["number"].alias("target"),
        task_id.alias("task"),
    )


def _get_parent_folder(path: str) -> str:
    return path[: path.rfind("/") + 1]


def _get_target_file(table: Table, target_by_partition: dict[str, str]) -> Column:
    """Return a new row's target file, falling back to a placeholder path in its partition."""
    partition_exprs = [
        f"'{c}=', coalesce(string({c}), '{NULL_PARTITION}'), '/'" for c in table.layout
    ]
    partition_sql = f"concat({', '.join(partition_exprs)})"
    when_clauses = "".join(
        f"WHEN {partition_sql} = '{partition}' THEN '{file}' "
        for partition, file in target_by_partition.items()
    )
    return expr(
        f"CASE {when_clauses} WHEN true THEN concat({partition_sql}, 'new') END"
    )


def _stage_empty_files(rows: DataFrame, staging_dir: str, num_files: int) -> list[str]:
    """Stage ``num_files`` empty Parquet files with the schema of ``rows`` and return their paths."""
    if not num_files:
        return []
    spark = rows.sparkSession
    staged_paths = [f"{staging_dir}/empty-{i}.parquet" for i in range(num_files)]
    rows.limit(0).write.parquet(f"{staging_dir}/none")
    (template_file,) = folders.matching(spark, staging_dir, "none/*.parquet")
    for staged_path in staged_paths:
        folders.copy_file(spark, f"{staging_dir}/{template_file}", staged_path)
    return staged_paths

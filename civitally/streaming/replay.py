"""Replay archived data through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from civitally.storage.scratch import create_scratch_folder
from civitally.streaming.runner import FileStreamSource


def replay(
    df: DataFrame,
    order_by: str,
    job: Callable[[FileStreamSource], None],
    num_batches: int = 2,
) -> None:
    """Write all rows to a new source folder in ``order_by`` ranges, running ``job`` after each.

    Every run after the first resumes from the job's checkpoint, as it would after a restart.
    """
    inbox = FileStreamSource(create_scratch_folder(df.sparkSession, "inbox").location)
    order_column = col(order_by)
    order_type = df.schema[order_by].dataType
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(
        percentile_approx(order_by, quantiles).cast("array<string>")
    ).first()[0]
    remaining = df
    for upper_bound in (upper_bounds or [])[:-1]:
        in_batch = order_column <= lit(upper_bound).cast(order_type)
        remaining.filter(in_batch).write.parquet(inbox.folder, mode="append")
        job(inbox)
        remaining = remaining.filter(~in_batch)
    remaining.write.parquet(inbox.folder, mode="append")
    job(inbox)

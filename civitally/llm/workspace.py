"""Store an operator run's intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from civitally.storage.folders import TempFolder
from civitally.storage.scratch import create_scratch_folder, get_shared_folder

Store = Callable[[DataFrame], DataFrame]

_CLEANER_SECONDS = 0.3


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    The tables survive executor loss and are deleted on exit. Unlike Spark checkpoints, they support
    column pruning and have size statistics, so Spark can split skewed keys when joining them.
    """
    folder = TempFolder(spark, get_shared_folder(spark), name)
    table_ids = itertools.count()
    try:
        yield lambda df: _checkpoint_to_parquet(
            df, f"{folder.location}/{next(table_ids)}"
        )
    finally:
        folder.remove()


def keep(df: DataFrame, name: str) -> DataFrame:
    """Persist a DataFrame as Parquet until the application ends, so lazy results can read it."""
    return _checkpoint_to_parquet(
        df, f"{create_scratch_folder(df.sparkSession, name).location}/rows"
    )


def _checkpoint_to_parquet(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to free unused shuffle files before the next large step.

    Spark deletes them when their plans are garbage-collected, which can otherwise take 30 minutes.
    The latest plan survives one collection, so GC runs twice, with a pause for the ContextCleaner.
    """
    spark._jvm.System.gc()
    time.sleep(_CLEANER_SECONDS)
    spark._jvm.System.gc()

"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.storage.folders import TempFolder, size_in_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for checkpoints.

    A local session without one gets a temporary folder. On a cluster that would not be shared,
    so there the missing setting is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_folder = TempFolder(spark, f"file://{tempfile.gettempdir()}", "civitally")
        temp_folder.remove_at_exit()
        folder = temp_folder.location
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> TempFolder:
    """Create a subfolder of the shared folder that is deleted when the application ends."""
    folder = TempFolder(spark, get_shared_folder(spark), prefix)
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame to compute it only once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input files are too few and too small to use them all.

    Use this before work that costs much more per row than a shuffle, such as parsing long texts.
    Input that already has enough parallelism is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < cores:
        return df
    row_groups = sum(
        size_in_bytes(spark, unquote(uri)) // _ROW_GROUP_BYTES + 1 for uri in files
    )
    return df.repartition(cores, *keys) if row_groups < cores else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(1)

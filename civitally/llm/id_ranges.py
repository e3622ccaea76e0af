"""Partition a corpus into ``doc_id`` ranges with roughly equal amounts of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

_SAMPLES_PER_RANGE = 16
_ROW_BYTES = 64
_MIN_RANGE_BYTES = 256 << 10


def compute_range_bounds(docs: DataFrame, range_bytes: int) -> np.ndarray:
    """Return each range's largest ``doc_id`` in ascending order, or no bounds for an empty table.

    Each range holds about ``range_bytes`` of text, or less if cores would otherwise be idle.
    Documents are sampled by hash, with probability proportional to size. Unlike Spark's built-in
    range partitioning, the ranges are therefore balanced by bytes and deterministic across retries.
    """
    doc_sizes = docs.select(
        "doc_id", (zeroifnull(octet_length("text")) + _ROW_BYTES).alias("size")
    )
    total_bytes, max_doc_id = doc_sizes.agg(F.sum("size"), F.max("doc_id")).first()
    if max_doc_id is None:
        return np.empty(0, np.int64)
    bytes_per_core = total_bytes / docs.sparkSession.sparkContext.defaultParallelism
    bytes_per_sample = (
        min(range_bytes, max(bytes_per_core, _MIN_RANGE_BYTES)) / _SAMPLES_PER_RANGE
    )
    hash_fraction = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    sampled_ids = (
        doc_sizes.filter(hash_fraction * bytes_per_sample < col("size"))
        .select("doc_id")
        .distinct()
        .toArrow()
    )
    upper_bounds = np.sort(sampled_ids["doc_id"].to_numpy())[
        _SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE
    ]
    return np.unique(np.append(upper_bounds, max_doc_id))


def range_number(doc_id: Column | str, upper_bounds: np.ndarray) -> Column:
    """Return the zero-based index of the range containing ``doc_id``, which must not be null."""

    def find_range_indices(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(upper_bounds, ids.to_numpy()), pa.int32())

    return arrow_udf(find_range_indices, "int")(doc_id)

"""Size-aware join helpers that broadcast small inputs and fall back to shuffle joins."""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, percentile_approx, struct

from civitally.storage.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 << 20

# Approximate per-task limit on the build side of a hash join, since hash tables cannot spill.
HASHED_BYTES_PER_TASK = 32 << 20

# Maximum key ranges pushed down to a scan. Fewer ranges prune less but never drop a match.
_KEY_RANGES = 16


def _estimated_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``rows`` in bytes."""
    size_exprs = [str(16 + 8 * len(rows.columns))]
    for name, dtype in rows.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct", "variant")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0L)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its estimated size in bytes."""
    rows = materialize(rows)
    return rows, rows.agg(_estimated_size_bytes(rows)).first()[0]


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its measured size is within the limit.

    Spark estimates an aggregate's size from its input, and would shuffle the large side of the
    join before runtime statistics correct that. Above the limit, a regular shuffle join is used.
    """
    rows, size = materialize_with_size(rows)
    return broadcast(rows) if size <= limit_bytes else rows


def hint_hash_join(
    rows: DataFrame, key: str = "unique_key", size: int | None = None
) -> DataFrame:
    """Mark a stored or materialized DataFrame with one row per key as a hash join's build side.

    The probe side is streamed and never sorted, so task memory does not depend on it. If ``size``
    in bytes exceeds the broadcast limit, the build side is split across as many tasks as needed.
    """
    size = rows.agg(_estimated_size_bytes(rows)).first()[0] if size is None else size
    if size <= BROADCAST_LIMIT_BYTES:
        return broadcast(rows)
    spark = rows.sparkSession
    num_tasks = math.ceil(size / HASHED_BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # AQE may coalesce partitions down to one per core. An explicit partition count prevents that,
    # but also disables skew join splitting, so repartition only when necessary.
    if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        rows = rows.repartition(max(num_tasks, shuffle_partitions), key)
    return rows.hint("shuffle_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, in which null keys match as they do in ``groupBy``."""
    aliases = {name: f"right_{name}" for name in on}
    condition = " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


class KeySet:
    """A set of distinct keys for filtering large tables with null-safe semi and anti joins."""

    def __init__(self, keys: DataFrame) -> None:
        self.columns = keys.columns
        self._keys, self._size = materialize_with_size(keys.distinct())

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._size <= BROADCAST_LIMIT_BYTES:
            return join_null_safe(rows, broadcast(self._keys), self.columns, how)
        # Struct fields also compare null-safely, and a struct gives a single partitioning column.
        key = struct(*self.columns)
        keys = hint_hash_join(
            self._keys.select(key.alias("right_key")), "right_key", self._size
        )
        return rows.join(keys, key == col("right_key"), how)


def lookup_by_keys(
    stored: DataFrame, batch: DataFrame, key: str = "unique_key"
) -> DataFrame:
    """Return the rows of a stored table whose integer key occurs in ``batch``.

    Request IDs increase over time, so a batch's keys fall in a few narrow ranges. These are pushed
    down to the scan, where Parquet statistics skip nearly all historical data. Other key
    distributions give the same results, with less data skipping.
    """
    keys = materialize(batch.select(key).dropna().distinct())
    size, median = keys.agg(
        _estimated_size_bytes(keys), percentile_approx(key, 0.5, 100)
    ).first()
    if median is None:
        return stored.limit(0)
    ranges = _key_ranges(keys, key, median)
    pruned = stored.filter(
        " OR ".join(f"{key} >= {lo}L AND {key} <= {hi}L" for lo, hi in ranges)
    )
    return pruned.join(hint_hash_join(keys, key, size), key, "left_semi")


def _key_ranges(keys: DataFrame, key: str, median: int) -> list[tuple[int, int]]:
    """Return up to ``_KEY_RANGES`` inclusive ranges covering all keys, split at the widest gaps."""
    # Buckets widen with distance from the median, so 64-bit keys yield fewer than 1,500 buckets.
    distance = f"double({key}) - double({median})"
    bucket = expr(f"signum({distance}) * floor(16 * log1p(abs({distance})))")
    buckets = sorted(
        row[1:] for row in keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [(high, low) for (_, high), (low, _) in itertools.pairwise(buckets)]
    widest_gaps = heapq.nlargest(_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [
        buckets[0][0],
        *itertools.chain.from_iterable(sorted(widest_gaps)),
        buckets[-1][1],
    ]
    return list(itertools.batched(bounds, 2))


def find_existing_keys(
    batch: DataFrame,
    target: DataFrame,
    key: str = "unique_key",
    is_stored: bool = False,
) -> DataFrame:
    """Return the distinct keys of ``batch`` that exist in ``target``.

    If the batch's keys can be broadcast, the target's key column is scanned without a shuffle.
    Set ``is_stored`` if that column is stored rather than parsed on read, to skip most of the scan.
    """
    if is_stored:
        return lookup_by_keys(target.select(key), batch, key).distinct()
    batch_keys = broadcast_if_small(batch.select(key).dropna().distinct())
    return target.select(key).join(batch_keys, key, "left_semi").distinct()


def anti_join_new_keys(
    batch: DataFrame,
    target: DataFrame,
    key: str = "unique_key",
    is_stored: bool = False,
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``, using ``find_existing_keys``.

    Duplicates within the batch and rows with a null key are preserved.
    """
    existing_keys = find_existing_keys(batch, target, key, is_stored)
    return batch.join(existing_keys, key, "left_anti").select(*batch.columns)

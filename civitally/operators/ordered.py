"""Running totals, row numbers and exact quantiles for groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid that, each group is split
into blocks by ranges of the ordering column: one window runs within each block, and a second over
the block totals computes each block's offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, shiftright

from civitally.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    join_null_safe,
    materialize_with_size,
)
from civitally.storage.scratch import materialize

# A block spans 2**16 values of the ordering column.
_BLOCK_BITS = 16


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value: Column,
    order_bits: int = 64,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value``, and ``group_total``.

    ``order_column`` names an integer column that is ``order_bits`` wide. Its values must be unique
    within each group, which bounds the block size. ``rows`` is read twice.
    """
    with_block = rows.withColumn("block", shiftright(order_column, _BLOCK_BITS))
    totals = with_block.groupBy(*keys, "block").agg(F.sum(value).alias("total"))
    offsets = _block_offsets(totals, keys, order_bits - _BLOCK_BITS)
    block_window = Window.partitionBy(*keys, "block").orderBy(order_column)
    cumulative = with_block.withColumn("running_total", F.sum(value).over(block_window))
    return (
        join_null_safe(cumulative, offsets, [*keys, "block"])
        .withColumn("running_total", expr("running_total + earlier_blocks"))
        .drop("block", "earlier_blocks")
    )


def _block_offsets(
    totals: DataFrame, keys: Sequence[str], block_bits: int
) -> DataFrame:
    """Return each block's offset within its group (``earlier_blocks``) and the ``group_total``.

    Sparse ordering values produce nearly as many blocks as rows. In that case the block totals
    are themselves split into blocks and summed recursively.
    """
    columns = [*keys, "block", "running_total - total AS earlier_blocks", "group_total"]
    totals, size = materialize_with_size(totals)
    can_broadcast = size <= BROADCAST_LIMIT_BYTES
    if not can_broadcast and block_bits > _BLOCK_BITS:
        inner_totals = totals.withColumnRenamed("block", "inner_block")
        cumulative = running_total(
            inner_totals, keys, "inner_block", col("total"), block_bits
        )
        return cumulative.withColumnRenamed("inner_block", "block").selectExpr(*columns)
    window = Window.partitionBy(*keys)
    total = F.sum("total")
    offsets = totals.withColumns(
        {
            "running_total": total.over(window.orderBy("block")),
            "group_total": total.over(window),
        }
    ).selectExpr(*columns)
    return broadcast(offsets) if can_broadcast else offsets


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_column: str, name: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``name``, and its size as ``group_rows``."""
    numbered = running_total(rows, keys, order_column, lit(1))
    return numbered.withColumnsRenamed(
        {"running_total": name, "group_total": "group_rows"}
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of an integer column and the size (``group_rows``) per group.

    The quantile for ``p`` is the value at position ``p * (n - 1)``, interpolated linearly. It is
    derived from cumulative counts of distinct values, so no task has to hold an entire group.
    """
    counts = materialize(
        rows.groupBy(*keys, value_column).agg(count("*").alias("copies"))
    )
    cumulative_counts = running_total(counts, keys, value_column, col("copies"))

    def value_at(position: str) -> str:
        return f"min({value_column}) FILTER (WHERE running_total > {position})"

    def quantile(probability: float) -> Column:
        position = f"{probability}D * (group_total - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    return cumulative_counts.groupBy(*keys).agg(
        F.max("group_total").alias("group_rows"),
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )

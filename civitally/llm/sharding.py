"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Each group of identical texts is a vector of those three loads, as fractions of a shard's capacity.
Groups are assigned, largest first, to the shard whose residual capacity has the highest dot product
with that vector (Panigrahy et al., 2011).

That heuristic is sequential, so groups are bucketed into tiers of similar size, and each tier is
hash-partitioned into lanes of bounded size. Each lane packs into an equal share of every shard's
remaining capacity. Only the per-shard loads are collected to the driver between tiers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from civitally.llm.batches import map_groups
from civitally.llm.words import WORD_PATTERN
from civitally.operators.ordered import running_total
from civitally.storage.scratch import materialize

ROW_OVERHEAD_BYTES = 16

# Weight of each load in the dot product. Balancing bytes takes priority when the loads conflict.
LOAD_WEIGHTS = {"size": 16.0, "n_tokens": 4.0, "n_rows": 1.0}

_TIER_RATIO = 16
_LANE_GROUPS_PER_SHARD = 8 * _TIER_RATIO
_LANES_PER_TASK = 100
_SLOT_BLOCK_ROWS = 10_000


def shard_documents(
    docs: DataFrame, shards: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Assign each row to a shard and a slot within it.

    Returns ``doc_id``, ``size``, ``n_tokens``, ``shard``, ``slot`` and the ``carry`` columns.
    ``size`` is the text's UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``, and ``n_tokens`` is its
    word count. Slots number a shard's rows consecutively from 0, in pseudo-random order. The result
    does not depend on how the input is partitioned.

    Identical texts share a shard, unless together they exceed its capacity for any load, in which
    case the group is split by ``doc_id``. Null text is treated as empty. Every row is assigned,
    including rows with a null or duplicate ``doc_id``. A single text that exceeds a shard's
    capacity leaves the other shards underfilled, and fewer texts than shards leaves some empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    text = coalesce(col("text").cast("string"), lit(""))
    doc_loads = materialize(
        docs.select(
            "doc_id",
            (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
            regexp_count(text, lit(WORD_PATTERN)).cast("bigint").alias("n_tokens"),
            lit(1).alias("n_rows"),
            xxhash64(text).alias("group"),
            struct(*carry).alias("carried"),
        )
    )
    totals = doc_loads.agg(*_summed_loads()).first()
    capacity = {name: max(totals[name] or 0, shards) / shards for name in LOAD_WEIGHTS}
    doc_loads = _salt_oversized_groups(doc_loads, capacity)
    sharded = materialize(
        doc_loads.join(
            _assign_shards(_compute_group_loads(doc_loads, capacity), shards), "group"
        )
    )
    numbered = _assign_slots(sharded, math.ceil(capacity["n_rows"] / _SLOT_BLOCK_ROWS))
    base_cols = ["doc_id", "size", "n_tokens", "shard", "slot"]
    passthrough_cols = [
        col("carried")[name].alias(name) for name in carry if name not in base_cols
    ]
    return numbered.select(*base_cols, *passthrough_cols)


def write_shards(docs: DataFrame, location: str, shards: int) -> None:
    """Write all columns as Parquet, partitioned by shard and sorted by slot."""
    sharded = shard_documents(docs, shards, carry=docs.columns)
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(location)


def _summed_loads() -> list[Column]:
    return [F.sum(name).alias(name) for name in LOAD_WEIGHTS]


def _compute_group_loads(doc_loads: DataFrame, capacity: dict[str, float]) -> DataFrame:
    """Compute each group's loads as fractions of shard capacity, with the largest as ``weight``."""
    fractions = [(F.sum(name) / capacity[name]).alias(name) for name in LOAD_WEIGHTS]
    return (
        doc_loads.groupBy("group")
        .agg(*fractions)
        .withColumn("weight", greatest(*LOAD_WEIGHTS))
    )


def _salt_oversized_groups(
    doc_loads: DataFrame, capacity: dict[str, float]
) -> DataFrame:
    """Salt groups that exceed shard capacity. Per load, there are fewer such groups than shards."""
    oversized = _compute_group_loads(doc_loads, capacity).filter("weight > 1")
    salt_counts = oversized.select(
        "group", ceil(col("weight") * _TIER_RATIO**2).alias("salts")
    )
    salted_key = xxhash64("group", pmod(xxhash64("doc_id"), "salts"))
    return (
        doc_loads.join(broadcast(salt_counts), "group", "left")
        .withColumn("group", salted_key)
        .drop("salts")
    )


def _assign_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``group``."""
    tier = greatest(floor(-log(float(_TIER_RATIO), "weight")), lit(0))
    groups = materialize(groups.withColumn("tier", tier))
    residual = np.ones((shards, len(LOAD_WEIGHTS)))
    parallelism = groups.sparkSession.sparkContext.defaultParallelism
    packed_tiers = [
        groups.selectExpr("*", "int(NULL) AS lane", "int(NULL) AS shard").limit(0)
    ]
    for tier, n_groups in sorted(groups.groupBy("tier").count().collect()):
        n_lanes = max(1, n_groups // (_LANE_GROUPS_PER_SHARD * shards))
        partitioned = (
            groups.filter(col("tier") == tier)
            .withColumn("lane", pmod("group", lit(n_lanes)).cast("int"))
            .repartitionById(
                min(n_lanes, max(parallelism, n_lanes // _LANES_PER_TASK)), "lane"
            )
        )
        pack = partial(_pack_lane, residual / n_lanes)
        packed = materialize(
            map_groups(partitioned.groupBy("lane"), pack, packed_tiers[0].schema)
        )
        packed_tiers.append(packed)
        for shard, *loads in packed.groupBy("shard").agg(*_summed_loads()).collect():
            # Round so the result does not depend on Spark's floating-point summation order.
            residual[shard] -= np.round(loads, 9)
    return reduce(DataFrame.union, packed_tiers).select("group", "shard")


def _pack_lane(capacity: np.ndarray, groups: pa.Table) -> pa.Table:
    """Assign each group a ``shard`` using the dot-product heuristic and the free ``capacity``."""
    groups = groups.sort_by([("size", "descending"), ("group", "ascending")])
    loads = np.column_stack([groups[name].to_numpy() for name in LOAD_WEIGHTS])
    # Rotate the shard order per lane, so that lanes do not all break ties the same way.
    shard_order = np.roll(
        np.arange(len(capacity)), groups["group"][0].as_py() % len(capacity)
    )
    residual, assignments = capacity[shard_order], []
    for load, weighted_load in zip(loads, loads * list(LOAD_WEIGHTS.values())):
        assignments.append(best_index := (residual @ weighted_load).argmax())
        residual[best_index] -= load
    return groups.append_column("shard", pa.array(shard_order[assignments], pa.int32()))


def _assign_slots(sharded: DataFrame, n_blocks: int) -> DataFrame:
    """Number each shard's rows in hash-partitioned blocks, so that no task sorts a whole shard."""
    row_hash = xxhash64("doc_id", "group")
    with_blocks = sharded.withColumn("lot", pmod(row_hash, lit(n_blocks)))
    block_sizes = materialize(with_blocks.groupBy("shard", "lot").count())
    block_offsets = running_total(
        block_sizes, ["shard"], "lot", col("count")
    ).selectExpr("shard", "lot", "running_total - count AS earlier")
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lot").orderBy(row_hash, "doc_id")
    )
    numbered = with_blocks.withColumn("slot", row_number - 1).join(
        block_offsets, ["shard", "lot"]
    )
    return numbered.withColumn("slot", col("slot") + col("earlier"))

"""Detect physical plans that do not scale, including those a job checkpoints or writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from civitally.storage.warehouse import Warehouse

UNWANTED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_scalable(rows: DataFrame) -> None:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    for operator in UNWANTED:
        assert operator not in plan, f"{operator} in {plan}"


@contextmanager
def guarded_plans(spark: SparkSession) -> Iterator[None]:
    """Apply ``assert_scalable`` to every DataFrame checkpointed or written in the block."""
    with pytest.MonkeyPatch.context() as patch:

        def add_plan_check(
            cls: type, method: str, get_df: Callable[..., DataFrame]
        ) -> None:
            original = getattr(cls, method)

            def wrapper(*args, **kwargs):
                assert_scalable(get_df(*args))
                return original(*args, **kwargs)

            patch.setattr(cls, method, wrapper)

        add_plan_check(type(spark.range(0)), "checkpoint", lambda rows: rows)
        add_plan_check(
            Warehouse, "_overwrite", lambda warehouse, table, rows, mode: rows
        )
        for method in ("parquet", "saveAsTable", "text"):
            add_plan_check(DataFrameWriter, method, lambda writer, *_: writer._df)
        yield

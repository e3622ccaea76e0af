"""Tests for per-task data volume in merges as the table and incoming deliveries grow."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from civitally.operators import joins
from civitally.plans import deliveries, maintenance
from civitally.storage import patches, tables
from tests import plans
from tests.comparison import collect_sorted_rows
from tests.sample_data import make_raw_row
from tests.test_publishing import JUNE_1, MAY_1, delivered, populate_warehouse, totals

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture
def one_scan_task(spark):
    spark.conf.set(MIN_PARTITION_NUM_KEY, "1")
    yield
    spark.conf.unset(MIN_PARTITION_NUM_KEY)


@pytest.fixture
def removals(spark, monkeypatch):
    """Capture planned anti joins on unique_key, under a broadcast limit that fits only a few keys."""
    anti_joins = []

    def record_anti_joins(df):
        plan_lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
        anti_joins.extend(
            node for node in plan_lines if "LeftAnti" in node and "unique_key" in node
        )

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    monkeypatch.setattr(plans, "assert_scalable", record_anti_joins)
    with plans.guarded_plans(spark):
        yield anti_joins


@pytest.mark.usefixtures("one_scan_task")
def test_rollback_splits_table_scan_across_tasks(spark, warehouse, monkeypatch):
    months = [MAY_1.replace(month=month) for month in range(1, 7)]
    populate_warehouse(
        warehouse, [make_raw_row(key, months[key % 6]) for key in range(60)]
    )
    arrivals_df = delivered(
        spark, [make_raw_row(key, months[key - 1]) for key in range(6)]
    )
    maintenance.upsert_requests(warehouse, arrivals_df)
    original_parquet = DataFrameWriter.parquet
    partition_sizes = []

    def parquet_spy(writer, path):
        if f"/staging/{tables.REQUESTS.name}" in path:
            partition_counts_df = (
                warehouse.read(tables.REQUESTS).groupBy(spark_partition_id()).count()
            )
            partition_sizes.extend(size for _, size in partition_counts_df.collect())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(patches, "ROWS_PER_TASK", 20)
    deliveries.withdraw_delivery(warehouse, arrivals_df, dt.date(2025, 1, 1))
    assert partition_sizes == [20, 20, 20]
    assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "1"
    stored_rows = collect_sorted_rows(
        warehouse.read(tables.REQUESTS), "unique_key", "created_at"
    )
    assert sorted(stored_rows) == [(key, months[key % 6]) for key in range(60)]


def test_upsert_with_many_new_keys_uses_broadcast_anti_join(spark, warehouse, removals):
    populate_warehouse(warehouse, [make_raw_row(key, MAY_1) for key in (0, 1, 1, "x")])
    arrivals_df = delivered(spark, [make_raw_row(key, JUNE_1) for key in range(1, 10)])
    assert maintenance.upsert_requests(warehouse, arrivals_df) == (8, 1, 0)
    assert removals and all("BroadcastHashJoin" in node for node in removals), removals
    stored_rows = collect_sorted_rows(
        warehouse.read(tables.REQUESTS), "unique_key", "created_at"
    )
    assert stored_rows == [
        (0, MAY_1),
        *[(key, JUNE_1) for key in range(1, 10)],
        (None, MAY_1),
    ]


def test_restatement_with_many_new_keys_uses_broadcast_anti_join(
    spark, warehouse, removals
):
    populate_warehouse(
        warehouse,
        [make_raw_row(key, MAY_1) for key in (0, 1, 1, "x")]
        + [make_raw_row(1, JUNE_1)],
    )
    arrivals_df = delivered(spark, [make_raw_row(key, JUNE_1) for key in range(1, 10)])
    restated_df = maintenance.restate_marts(warehouse, arrivals_df)
    assert removals and all("BroadcastHashJoin" in node for node in removals), removals
    counts = collect_sorted_rows(
        restated_df, "metric_date", "old_requests", "new_requests"
    )
    assert counts == [(MAY_1.date(), 4, 2), (JUNE_1.date(), 1, 9)]
    assert totals(warehouse) == {MAY_1: 2, JUNE_1: 9}

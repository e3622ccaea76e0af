"""Tests that key sets too large to broadcast avoid a sort-merge join on the stored requests."""

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import spark_partition_id

from civitally.operators import joins
from civitally.plans import deliveries, maintenance
from civitally.queries import corrections, publishing
from civitally.storage import tables
from tests import plans
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.sample_data import (
    generate_edge_case_tables,
    make_df,
    make_raw_row,
    write_data_folder,
)
from tests.test_publishing import (
    JUNE_1,
    MAY_1,
    MAY_2,
    delivered,
    populate_warehouse,
    totals,
)


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (0,))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_requests_stream(rows):
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert "requests[" not in plan or "SortMergeJoin" not in plan, plan


@contextmanager
def streamed_requests(spark):
    with pytest.MonkeyPatch.context() as patch, plans.guarded_plans(spark):
        patch.setattr(plans, "assert_scalable", assert_requests_stream)
        yield


@pytest.mark.parametrize("task_bytes", [8, 1 << 20])
def test_shuffled_key_set_is_null_safe_and_preserves_duplicates(
    spark, monkeypatch, task_bytes
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", task_bytes)
    matched_rows = [(1, "a"), (1, "a"), (1, None), (None, "b"), (None, None)]
    unmatched_rows = [(0, ""), (0, "b"), (1, ""), (2, "a"), (2, "a"), (None, "a")]
    key_set = joins.KeySet(make_df(spark, matched_rows, "id bigint, name string"))
    df = make_df(spark, matched_rows + unmatched_rows, "id bigint, name string")
    assert collect_sorted_rows(key_set.matching(df)) == matched_rows
    assert collect_sorted_rows(key_set.others(df)) == unmatched_rows


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_partition_size_stays_bounded_as_key_count_grows(spark, monkeypatch, count):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 24 * 1_000)
    keys_df, stored_df = (
        spark.range(end).toDF("unique_key") for end in (count, 2 * count)
    )
    for matched_df in (
        joins.lookup_by_keys(stored_df, keys_df),
        joins.KeySet(keys_df).matching(stored_df),
    ):
        partition_sizes = [
            size
            for _, size in matched_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == count
        assert max(partition_sizes) < 1_200


def test_large_rollback_avoids_sort_merge_join_on_stored_requests(spark, warehouse):
    populate_warehouse(
        warehouse, [make_raw_row(key, MAY_1) for key in (1, 1, 2, 3, "x")]
    )
    first_batch = [make_raw_row(key, JUNE_1) for key in (1, 2, 4)]
    second_batch = [make_raw_row(2, MAY_2)]
    arrivals_df = delivered(spark, first_batch, second_batch)
    with streamed_requests(spark):
        maintenance.upsert_requests(warehouse, arrivals_df)
        report_df = deliveries.withdraw_delivery(
            warehouse, arrivals_df, dt.date(2025, 1, 1)
        )
    assert collect_sorted_rows(report_df) == [
        (1, "restored", None),
        (2, "superseded", 200),
        (4, "removed", None),
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read(tables.REQUESTS), "unique_key", "created_at"
    )
    assert stored_rows == [
        (1, MAY_1),
        (1, MAY_1),
        (2, MAY_2),
        (3, MAY_1),
        (None, MAY_1),
    ]
    assert totals(warehouse) == {MAY_1: 4, MAY_2: 1}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (publishing.delivery_rollback, publishing.DELIVERY_ROLLBACK_SQL),
        (corrections.request_upsert, corrections.REQUEST_UPSERT_SQL),
    ],
    ids=["delivery_rollback", "request_upsert"],
)
def test_merged_table_query_avoids_sort_merge_join(spark, data, tmp_path, query, sql):
    data_dir = write_data_folder(tmp_path, generate_edge_case_tables(), data)
    result_df = query(spark, data_dir)
    assert_requests_stream(result_df)
    assert_matches_sql(result_df, sql, data_dir)


def test_large_restatement_avoids_sort_merge_join_on_stored_requests(spark, warehouse):
    populate_warehouse(warehouse, [make_raw_row(key, MAY_1) for key in (1, 1, 2, "x")])
    arrivals_df = delivered(spark, [make_raw_row(1, JUNE_1), make_raw_row(3, JUNE_1)])
    with streamed_requests(spark):
        restated_df = maintenance.restate_marts(warehouse, arrivals_df)
    counts = collect_sorted_rows(
        restated_df, "metric_date", "old_requests", "new_requests"
    )
    assert counts == [(MAY_1.date(), 4, 2), (JUNE_1.date(), 0, 2)]
    assert totals(warehouse) == {MAY_1: 2, JUNE_1: 2}

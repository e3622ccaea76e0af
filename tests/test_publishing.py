"""Tests for delivery validation and rollback, the star schema, and record linkage."""

import datetime as dt

import pytest

from civitally import schemas
from civitally.operators.linkage import link_keyless_rows
from civitally.plans import deliveries, maintenance, rebuilds, star_schema
from civitally.queries import publishing
from civitally.storage import patches, tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.failures import reopen_warehouse, stopped_at
from tests.sample_data import (
    at,
    generate_edge_case_tables,
    make_df,
    make_raw_df,
    make_raw_row,
    make_requests_df,
    write_data_folder,
)

MAY_1 = at("2024-05-01")
MAY_2 = at("2024-05-02")
JUNE_1 = at("2024-06-01")


def delivered(spark, *batches):
    """Build an arrivals DataFrame from batches of raw rows, one per day from 2025-01-01."""
    rows = [
        {"arrival_id": 100 * day + n, "arrived_at": dt.datetime(2025, 1, day), **row}
        for day, batch in enumerate(batches, 1)
        for n, row in enumerate(batch)
    ]
    return make_df(spark, rows, schemas.RAW_ARRIVALS)


def populate_warehouse(warehouse, rows):
    warehouse.replace(tables.RAW_REQUESTS, make_raw_df(warehouse.spark, rows))
    rebuilds.backfill_requests(warehouse)
    rebuilds.rebuild_marts(warehouse)


def totals(warehouse):
    totals_df = warehouse.read(tables.DAILY_TOTALS)
    return dict(
        collect_sorted_rows(
            totals_df, "CAST(target_date AS timestamp_ntz)", "total_requests"
        )
    )


def get_max_rows_per_file(warehouse):
    files_df = warehouse.read(tables.REQUESTS).selectExpr("input_file_name() AS file")
    return max(row_count for _, row_count in files_df.groupBy("file").count().collect())


def test_publish_resumes_after_failure_and_loads_only_valid_deliveries(
    spark, warehouse
):
    def make_batch(first_key, count=4):
        return [make_raw_row(first_key + n, MAY_2) for n in range(count)]

    populate_warehouse(warehouse, [make_raw_row(0, MAY_1)])
    batches = [
        make_batch(0),
        [*make_batch(10, 3), make_raw_row(None, MAY_2)],
        make_batch(20, 2) * 2,
    ]
    batches += [
        *[make_batch(10)] * 4,
        make_batch(30, 13),
        make_batch(50, 12),
        make_batch(70, 1),
    ]
    deliveries.publish_deliveries(warehouse, delivered(spark, *batches[:3]))
    with stopped_at("append", deliveries.DELIVERY_VERDICTS):
        deliveries.publish_deliveries(warehouse, delivered(spark, *batches))
    warehouse = reopen_warehouse(warehouse)
    for _ in range(2):
        verdicts_df = deliveries.publish_deliveries(
            warehouse, delivered(spark, *batches)
        )
        assert [row[-3:] for row in collect_sorted_rows(verdicts_df)] == [
            *[
                ("published", 3, 4),
                ("unreadable", 0, 4),
                ("repeated", 0, 4),
                ("published", 4, 8),
            ],
            *[("published", 0, 8)] * 3,
            *[("volume", 0, 8), ("published", 12, 20), ("volume", 0, 20)],
        ]
    assert totals(warehouse) == {MAY_1: 1, MAY_2: 19}
    quarantine_counts_df = (
        warehouse.read(deliveries.HELD_DELIVERIES).groupBy("verdict").count()
    )
    assert collect_sorted_rows(quarantine_counts_df) == [
        ("repeated", 4),
        ("unreadable", 4),
        ("volume", 14),
    ]


def test_withdraw_delivery_restores_previous_versions_and_resumes_after_failure(
    spark, warehouse
):
    populate_warehouse(
        warehouse,
        [make_raw_row(1, MAY_1), make_raw_row(1, MAY_1), make_raw_row(None, MAY_1)],
    )
    bad_batch = [make_raw_row(key, JUNE_1) for key in (1, 2, 3, 4, None)]
    arrivals_df = delivered(
        spark, [make_raw_row(2, MAY_2)], bad_batch, [make_raw_row(3, MAY_2)]
    )
    maintenance.restate_marts(warehouse, arrivals_df)
    with stopped_at("_move_in", tables.REQUESTS):
        deliveries.withdraw_delivery(warehouse, arrivals_df, dt.date(2025, 1, 2))
    warehouse = reopen_warehouse(warehouse)
    assert collect_sorted_rows(
        deliveries.withdraw_delivery(warehouse, arrivals_df, dt.date(2025, 1, 2))
    ) == [
        *[(1, "restored", None), (2, "restored", 100)],
        *[(3, "superseded", 300), (4, "removed", None)],
    ]
    assert deliveries.withdraw_delivery(
        warehouse, arrivals_df, dt.date(2025, 2, 2)
    ).isEmpty()
    assert totals(warehouse) == {MAY_1: 3, MAY_2: 2}
    assert warehouse.read(deliveries.WITHDRAWN_ARRIVALS).count() == 5

    deliveries.withdraw_delivery(warehouse, arrivals_df, dt.date(2025, 1, 1))
    assert collect_sorted_rows(warehouse.read(tables.REQUESTS), "unique_key") == [
        (1,),
        (1,),
        (3,),
        (None,),
    ]


def test_restate_marts_splits_large_partition_across_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(patches, "ROWS_PER_TASK", 20)
    populate_warehouse(warehouse, [make_raw_row(key, MAY_1) for key in range(90)])
    maintenance.restate_marts(warehouse, delivered(spark, [make_raw_row(1, JUNE_1)]))
    assert get_max_rows_per_file(warehouse) <= 20
    assert totals(warehouse) == {MAY_1: 89, JUNE_1: 1}


def test_withdraw_delivery_splits_large_partition_across_tasks(
    spark, warehouse, monkeypatch
):
    populate_warehouse(warehouse, [make_raw_row(key, MAY_1) for key in range(90)])
    arrivals_df = delivered(spark, [make_raw_row(1, MAY_2), make_raw_row(90, JUNE_1)])
    maintenance.upsert_requests(warehouse, arrivals_df)
    monkeypatch.setattr(patches, "ROWS_PER_TASK", 20)
    deliveries.withdraw_delivery(warehouse, arrivals_df, dt.date(2025, 1, 1))
    assert get_max_rows_per_file(warehouse) <= 20
    assert totals(warehouse) == {MAY_1: 90}


def test_surrogate_keys_map_one_to_one_to_dimension_values(spark, data, tmp_path):
    folder = write_data_folder(tmp_path, generate_edge_case_tables(), data)
    star_df = publishing.star_schema_publish(spark, folder)
    id_columns = [dimension.columns[0] for dimension in star_schema.TEXT_DIMENSIONS]
    assert_matches_sql(star_df.drop(*id_columns), publishing.STAR_VALUES_SQL, folder)
    for dimension in star_schema.TEXT_DIMENSIONS:
        members = star_df.select(dimension.columns).distinct().collect()
        assert (
            len(members)
            == len({row[0] for row in members})
            == len({row[1:] for row in members})
        )


def test_extend_star_preserves_surrogate_keys_and_adds_each_request_once(
    spark, warehouse
):
    history_df = make_requests_df(spark, [make_raw_row(1, None, agency="B")])
    (initial_row,) = collect_sorted_rows(star_schema.build_star(warehouse, history_df))
    batch = [
        make_raw_row(1, MAY_1),
        make_raw_row(2, MAY_1, agency="A"),
        make_raw_row(2, None),
    ]
    arrivals_df = delivered(spark, batch)
    with stopped_at("append", star_schema.FACTS, after=True):
        star_schema.extend_star(warehouse, arrivals_df)
    extended_rows = collect_sorted_rows(star_schema.extend_star(warehouse, arrivals_df))
    assert extended_rows == [initial_row, (2, 20240501, 3, 2, "A", *initial_row[5:])]

    warehouse.append(
        star_schema.DATES, make_df(spark, [(0,)], star_schema.DATES.schema)
    )
    with pytest.raises(RuntimeError, match="date_id 0 has 2 members"):
        star_schema.verify_star(warehouse)


def test_keyless_row_is_linked_only_when_best_match_is_unique(spark):
    def make_row(key, values):
        columns = (
            "agency",
            "complaint_type",
            "descriptor",
            "incident_zip",
            "incident_address",
        )
        return make_raw_row(
            key, MAY_1, **{c: v.strip("-") for c, v in zip(columns, values)}
        )

    keyed = [(1, "aaaaa"), (2, "aaaab"), (3, "ccccx"), (3, "xcccc"), (4, "ddd--")]
    keyed += [(5, "eeeex"), (6, "xeeee")]
    keyless = [
        (values, values) for values in ("aaaaA", "aaaaz", "ccccc", "ddd--", "eeeee")
    ]
    linked_df = link_keyless_rows(
        make_requests_df(spark, [make_row(*pair) for pair in keyed * 2 + keyless])
    )
    assert collect_sorted_rows(
        linked_df, "unique_key_str", "agreements", "best_keys", "recovered_key"
    ) == [
        ("aaaaA", 5, 1, 1),
        ("aaaaz", 4, 2, None),
        ("ccccc", 4, 1, 3),
        ("ddd--", None, 0, None),
        ("eeeee", 4, 2, None),
    ]

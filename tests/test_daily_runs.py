"""Tests for backfills, nightly incremental loads and restatements on 12 hand-checked requests."""

import datetime as dt

import pytest

from civitally import schemas
from civitally.operators import marts
from civitally.plans import maintenance, nightly, rebuilds
from civitally.storage import tables
from tests.comparison import collect_sorted_rows
from tests.failures import reopen_warehouse, stopped_at
from tests.sample_data import at, make_df, make_raw_df, make_raw_row

SAT, SUN, MON, TUE = (dt.date(2024, 3, day) for day in (9, 10, 11, 12))

RAW = [
    make_raw_row(
        key,
        created,
        closed,
        status=status,
        borough=borough,
        complaint_type=complaint_type,
    )
    for key, created, closed, status, borough, complaint_type in [
        (
            1,
            at("2024-03-09 08:00"),
            at("2024-03-09 10:30"),
            "Closed",
            "03 BRONX",
            "Noise",
        ),
        (2, at("2024-03-09 00:00"), "", "Open", "BRONX", "Noise"),
        (
            3,
            at("2024-03-09 12:00"),
            at("2024-03-09 11:00"),
            "Pending",
            "01 BRONX",
            "Noise",
        ),
        (4, at("2024-03-09 23:59:59"), None, "Closed", "STATEN ISLAND", "Heat"),
        (
            5,
            at("2024-03-10 02:30"),
            at("2024-03-10 04:00"),
            "Closed",
            "01 BROOKLYN",
            "Heat",
        ),
        (
            5,
            at("2024-03-10 02:30"),
            at("2024-03-10 04:00"),
            "Closed",
            "01 BROOKLYN",
            "Heat",
        ),
        (
            "x7",
            at("2024-03-10 09:00"),
            at("2024-03-11 09:00"),
            "CLOSED",
            "0 Unspecified",
            "Noise",
        ),
        (
            8,
            "02/30/2024 09:00:00 AM",
            at("2024-03-10 09:00"),
            "Closed",
            "QUEENS",
            "Noise",
        ),
        (9, at("2024-03-11 09:00"), at("2024-03-11 09:00:01"), None, "QUEENS ", None),
        (10, at("2024-03-11 13:00"), "garbage", "Open", None, None),
        (
            11,
            at("2024-03-11 14:00"),
            at("2024-03-11 14:00"),
            "Closed",
            "12 MANHATTAN",
            "Noise",
        ),
        (12, at("2024-03-11 15:00"), "", "Open", "07 QUEENS", "Heat"),
    ]
]


@pytest.fixture
def landed(spark, warehouse):
    warehouse.replace(tables.RAW_REQUESTS, make_raw_df(spark, RAW))
    return warehouse


def totals(warehouse):
    return dict(
        collect_sorted_rows(
            warehouse.read(tables.DAILY_TOTALS), "target_date", "total_requests"
        )
    )


def assert_marts_are_current(warehouse):
    requests_df = warehouse.read(tables.REQUESTS)
    assert collect_sorted_rows(
        warehouse.read(tables.DAILY_METRICS)
    ) == collect_sorted_rows(marts.daily_metrics(requests_df))
    assert collect_sorted_rows(
        warehouse.read(tables.DAILY_TOTALS)
    ) == collect_sorted_rows(marts.daily_totals(requests_df))


def test_backfill_produces_expected_marts(landed):
    assert tuple(rebuilds.backfill_requests(landed)) == (SAT, MON, 12)
    rebuilds.rebuild_marts(landed)
    assert collect_sorted_rows(landed.read(tables.DAILY_METRICS)) == [
        (SAT, "BRONX", "Noise", 3, 2, 0.75),
        (SAT, "ISLAND", "Heat", 1, 0, None),
        (SUN, "BROOKLYN", "Heat", 2, 2, 1.5),
        (SUN, "Unspecified", "Noise", 1, 1, 24.0),
        (MON, "MANHATTAN", "Noise", 1, 1, 0.0),
        (MON, "QUEENS", "Heat", 1, 0, None),
        (MON, None, None, 2, 1, 1 / 3600),
    ]
    assert collect_sorted_rows(landed.read(tables.DAILY_TOTALS)) == [
        (SAT, 4, 6, True, 3),
        (SUN, 3, 7, True, 3),
        (MON, 4, 1, False, 3),
    ]
    labels = dict(
        collect_sorted_rows(
            landed.read_view("borough_metrics"), "borough", "borough_location"
        )
    )
    assert labels["ISLAND"].startswith("Staten Island, ")
    assert (labels["Unspecified"], labels[None]) == ("Unspecified", None)


def test_daily_load_skips_existing_keys_regardless_of_date(spark, landed):
    assert nightly.load_day(landed, SUN) == 3
    assert nightly.load_day(landed, SUN) == 1
    landed.append(
        tables.RAW_REQUESTS,
        make_raw_df(spark, [make_raw_row(5, at("2024-03-11 10:00"))]),
    )
    assert nightly.daily_etl(landed, MON) == 4
    assert totals(landed) == {MON: 4}
    closed_df = landed.read(tables.REQUESTS).filter("is_closed")
    assert collect_sorted_rows(closed_df, "unique_key") == [(5,), (5,), (11,)]


def test_strict_load_deduplicates_keys_and_is_idempotent(spark, landed):
    open_duplicate = make_raw_row(5, at("2024-03-10 02:30"), status="Assigned")
    landed.append(tables.RAW_REQUESTS, make_raw_df(spark, [open_duplicate]))
    assert [nightly.load_day(landed, SUN, strict=True) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(
        landed.read(tables.REQUESTS), "unique_key", "status"
    ) == [(5, "Closed")]
    assert collect_sorted_rows(landed.read(tables.KEYLESS_DAILY_ROWS), "status") == [
        ("CLOSED",)
    ]


def test_sweep_loads_late_and_undated_requests_exactly_once_after_interruption(
    spark, landed
):
    nightly.catch_up(landed, SAT, MON)
    late_rows = [make_raw_row(key, at("2024-03-09 10:00")) for key in (30, "030", 1)]
    landed.append(tables.RAW_REQUESTS, make_raw_df(spark, late_rows))
    with stopped_at("append", tables.REQUESTS, after=True):
        nightly.sweep(landed)
    warehouse = reopen_warehouse(landed)
    assert nightly.sweep(warehouse) == 0
    assert totals(warehouse) == {SAT: 5, SUN: 3, MON: 4}
    assert warehouse.read(tables.REQUESTS).count() == len(RAW) + 1
    assert_marts_are_current(warehouse)


def test_daily_etl_defaults_to_yesterday(spark, warehouse):
    noon = dt.datetime.combine(nightly.yesterday(), dt.time(12))
    rows = [make_raw_row(1, noon), make_raw_row(2, noon - dt.timedelta(days=1))]
    assert nightly.daily_etl(warehouse, raw=make_raw_df(spark, rows)) == 1


def test_refresh_is_idempotent_and_clears_day_without_requests(spark, landed):
    rebuilds.backfill_requests(landed)
    rebuilds.rebuild_marts(landed)
    rebuilds.backfill_requests(landed, make_raw_df(spark, RAW[:8]))
    for _ in range(2):
        nightly.refresh_day(landed, MON)
        assert totals(landed) == {SAT: 4, SUN: 3}
    assert_marts_are_current(landed)


@pytest.mark.parametrize(
    ("method", "table"),
    [
        ("append", tables.LOADED_DAYS),
        ("replace_days", tables.DAILY_METRICS),
        ("replace_days", tables.DAILY_TOTALS),
    ],
    ids=["before the ledger", "between load and refresh", "between the marts"],
)
def test_catch_up_recovers_after_interruption(landed, method, table):
    with stopped_at(method, table):
        nightly.catch_up(landed, SAT, SUN)
    warehouse = reopen_warehouse(landed)
    assert nightly.catch_up(warehouse, SAT, TUE)[TUE] == 0
    assert nightly.catch_up(warehouse, SAT, TUE) == {}
    assert totals(warehouse) == {SAT: 4, SUN: 3, MON: 4}
    assert_marts_are_current(warehouse)


def test_restatement_refreshes_previous_dates_of_updated_requests_after_interruption(
    spark, landed
):
    rebuilds.backfill_requests(landed)
    rebuilds.rebuild_marts(landed)
    new_created_at = at("2024-04-02 09:00")
    rows = [
        {
            "arrival_id": arrival_id,
            "arrived_at": at("2024-04-03"),
            **make_raw_row(key, new_created_at),
        }
        for arrival_id, key in enumerate([5, 20, None])
    ]
    arrivals_df = make_df(spark, rows, schemas.RAW_ARRIVALS)
    with stopped_at("merge", tables.REQUESTS, after=True):
        maintenance.restate_marts(landed, arrivals_df)
    warehouse = reopen_warehouse(landed)
    maintenance.restate_marts(warehouse, arrivals_df)
    assert totals(warehouse) == {SAT: 4, SUN: 1, MON: 4, new_created_at.date(): 2}
    assert_marts_are_current(warehouse)
    assert collect_sorted_rows(
        warehouse.read(tables.KEYLESS_ARRIVALS), "arrival_id"
    ) == [(2,)]
    assert maintenance.upsert_requests(warehouse, arrivals_df) == (0, 2, 1)


def test_audit_detects_stale_days_and_refresh_repairs_them(spark, landed):
    rebuilds.backfill_requests(landed)
    rebuilds.rebuild_marts(landed)
    updated_row = {**RAW[0], "closed_date_str": "03/09/2024 11:30:00 AM"}
    rebuilds.backfill_requests(landed, make_raw_df(spark, [updated_row, *RAW[1:8]]))
    assert collect_sorted_rows(maintenance.audit_marts(landed)) == [
        (SAT, 4, 4, 4, 1),
        (MON, 0, 4, 4, 3),
    ]
    assert nightly.refresh_stale(landed) == [SAT, MON]
    assert maintenance.audit_marts(landed).isEmpty()


def test_compaction_skips_interrupted_load_pending_retry(landed):
    nightly.catch_up(landed, SAT, SAT)
    with stopped_at("append", tables.LOADED_DAYS):
        nightly.catch_up(landed, SAT, SUN)
    assert maintenance.compact_requests(landed) == 4
    nightly.catch_up(landed, SAT, MON)
    assert maintenance.compact_requests(landed) == 11
    assert landed.loads(tables.REQUESTS) == ["base"]
    assert totals(landed) == {SAT: 4, SUN: 3, MON: 4}
    assert_marts_are_current(landed)


def test_deduplication_accounts_for_every_row(landed):
    counts_by_key = dict(
        collect_sorted_rows(
            maintenance.deduplicate_history(landed), "unique_key", "copies"
        )
    )
    assert counts_by_key[5] == 2
    assert sum(counts_by_key.values()) + landed.read(
        maintenance.KEYLESS_REQUESTS
    ).count() == len(RAW)

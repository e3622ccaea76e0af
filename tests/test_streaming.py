"""Check that streaming jobs produce the same tables regardless of batching, failures and replays."""

import functools
import queue
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from civitally import schemas
from civitally.queries import streams
from civitally.queries.sql_terms import ARRIVALS
from civitally.queries.warehouse_runs import (
    build_backfilled_warehouse,
    read_metrics_with_day_total,
)
from civitally.sources.dataset import read_requests
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse
from civitally.streaming import follow_ups, loads, monitors
from civitally.streaming.runner import FileStreamSource
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.failures import reopen_warehouse
from tests.sample_data import (
    make_arrow_table,
    at,
    generate_edge_case_tables,
    make_raw_row,
    write_data_folder,
)

# Job name -> (job function, output table, reference SQL for the table's final contents).
JOBS = {
    "marts": (loads.stream_marts, tables.REQUESTS, streams.INCREMENTAL_STREAM_SQL),
    "pages": (
        loads.stream_service_pages,
        loads.SERVICE_REQUESTS,
        streams.STREAM_API_INGEST_SQL,
    ),
    "state": (
        loads.stream_current_state,
        loads.CURRENT_REQUESTS,
        streams.STREAM_REQUEST_UPSERT_SQL,
    ),
    "demand": (
        monitors.stream_sliding_demand,
        monitors.SLIDING_DEMAND,
        streams.STREAM_SLIDING_DEMAND_SQL,
    ),
    "health": (
        monitors.stream_feed_health,
        monitors.FEED_HEALTH,
        streams.STREAM_FEED_HEALTH_SQL,
    ),
    "bursts": (
        monitors.stream_address_bursts,
        monitors.ADDRESS_BURSTS,
        streams.STREAM_ADDRESS_BURSTS_SQL,
    ),
    "pairs": (
        follow_ups.stream_closure_pairs,
        follow_ups.CLOSURE_PAIRS,
        streams.STREAM_CLOSURE_MATCHING_SQL,
    ),
    "alerts": (
        follow_ups.stream_overdue_alerts,
        follow_ups.OVERDUE_ALERTS,
        streams.STREAM_OVERDUE_ALERTS_SQL,
    ),
}


class CrashAfterWriteWarehouse(Warehouse):
    """A warehouse that raises after writing the given table, before the batch is committed."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.root, warehouse.name)
        self.fatal = table

    def _overwrite(self, table, df, mode):
        super()._overwrite(table, df, mode)
        self._stop_at(table)

    def _move_in(self, table, moves):
        super()._move_in(table, moves)
        self._stop_at(table)

    def _stop_at(self, table):
        if table == self.fatal:
            raise RuntimeError("stopped by the test")


def run_with_a_failure(spark, name, folder, inbox_path):
    job, table, sql = JOBS[name]
    if name == "health":
        job = functools.partial(job, history=read_requests(spark, folder))
    feed, sort_columns = ("raw_arrivals", ["arrived_at", "arrival_id"])
    if name == "pages":
        feed, sort_columns = ("api_pages", ["fetch_id", "page_offset"])
    rows = pq.read_table(f"{folder}/{feed}.parquet").sort_by(
        [(c, "ascending") for c in sort_columns]
    )
    warehouse = Warehouse.scratch(spark)
    if name == "marts":
        warehouse = build_backfilled_warehouse(spark, folder, marts=True)

    # Batch boundaries split rows with the same arrival time; the third batch is empty.
    boundaries = [len(rows) * percent // 100 for percent in (0, 11, 48, 48, 100)]
    source = FileStreamSource(str(inbox_path), batches_per_fold=2)
    for batch_id, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        pq.write_table(rows[start:end], inbox_path / f"{batch_id}.parquet")
        if batch_id == 1:
            with pytest.raises(Exception, match="stopped by the test"):
                job(CrashAfterWriteWarehouse(warehouse, table), source)
            warehouse = reopen_warehouse(warehouse)
        job(warehouse, source)
    job(warehouse, source)

    assert not warehouse.read(table).isEmpty()
    assert_matches_sql(warehouse.read(table), sql, folder)
    assert not any(load_id.endswith("-000000000") for load_id in warehouse.loads(table))
    if name == "marts":
        marts_df = read_metrics_with_day_total(warehouse)
        assert_matches_sql(marts_df, streams.STREAM_INCREMENTAL_MARTS_SQL, folder)
        keyless_sql = (
            f"WITH {ARRIVALS} SELECT arrival_id FROM arrivals WHERE unique_key IS NULL"
        )
        quarantined_df = warehouse.read(tables.KEYLESS_ARRIVALS).select("arrival_id")
        assert_matches_sql(quarantined_df, keyless_sql, folder)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run all jobs concurrently, since each is mostly idle on such small inputs."""
    folder = write_data_folder(
        tmp_path_factory.mktemp("feed"), generate_edge_case_tables(seed=2)
    )
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            name: pool.submit(
                run_with_a_failure, spark, name, folder, tmp_path_factory.mktemp(name)
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_batching_replays_and_restarts_do_not_change_result(runs, name):
    runs[name].result()


def test_polling_job_processes_files_as_they_arrive(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    warehouse = Warehouse.scratch(session)
    source = FileStreamSource(str(tmp_path), check_every="1 second")
    processed_batches = queue.Queue()
    stream_df = (
        source.arrivals(session)
        .select("unique_key", "arrived_at", "arrival_id")
        .distinct()
    )

    def process_batch(batch_df, _):
        processed_batches.put(collect_sorted_rows(batch_df, "unique_key", "arrival_id"))

    def write_and_await_batch(batch_id, keys):
        rows = [
            (10 * batch_id + n, at("2025-01-01"), key) for n, key in enumerate(keys)
        ]
        pq.write_table(
            make_arrow_table(rows, schemas.RAW_ARRIVALS), tmp_path / ".partial"
        )
        (tmp_path / ".partial").rename(tmp_path / f"{batch_id}.parquet")
        return processed_batches.get(timeout=120)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            source.process_first_arrivals, stream_df, warehouse, "watch", process_batch
        )
        try:
            assert write_and_await_batch(1, ["7", "7"]) == [(7, 10)]
            assert write_and_await_batch(2, ["7", "8"]) == [(8, 21)]
            session.streams.active[0].processAllAvailable()
            state_metrics = session.streams.active[0].lastProgress["stateOperators"][0]
            assert (
                state_metrics["numShufflePartitions"]
                == spark.sparkContext.defaultParallelism
            )
        finally:
            for query in session.streams.active:
                query.stop()
        job.result()
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_cluster_state_store_is_disk_backed_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    (tmp_path / "inbox").mkdir()
    folder = write_data_folder(tmp_path, generate_edge_case_tables(seed=2))
    run_with_a_failure(spark, "pairs", folder, tmp_path / "inbox")
    assert any(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def write_arrival_file(folder, batch_id, arrived_at, *rows):
    folder.mkdir(exist_ok=True)
    arrivals = [
        {"arrival_id": 10 * batch_id + n, "arrived_at": at(arrived_at), **row}
        for n, row in enumerate(rows)
    ]
    pq.write_table(
        make_arrow_table(arrivals, schemas.RAW_ARRIVALS), folder / f"{batch_id}.parquet"
    )
    return FileStreamSource(str(folder))


def test_restart_with_earlier_clock_does_not_drop_or_duplicate_rows(
    warehouse, tmp_path, monkeypatch
):
    for batch_id, status in enumerate(["Open", "Closed", "Closed"]):
        now = lit(f"2030-01-0{9 - batch_id}").cast("timestamp")
        monkeypatch.setattr(F, "current_timestamp", lambda now=now: now)
        request = make_raw_row(1, at("2025-01-01"), status=status)
        source = write_arrival_file(
            tmp_path / "inbox", batch_id, f"2025-01-0{2 + batch_id}", request
        )
        follow_ups.stream_closure_pairs(warehouse, source)
        monitors.stream_sliding_demand(warehouse, source)
    pairs_df = warehouse.read(follow_ups.CLOSURE_PAIRS)
    assert collect_sorted_rows(
        pairs_df, "opening_arrival_id", "closing_arrival_id"
    ) == [(0, 10)]
    assert (
        collect_sorted_rows(warehouse.read(monitors.SLIDING_DEMAND), "requests_count")
        == [(1,)] * 4
    )


def test_small_batch_does_not_read_unaffected_partitions_or_history(
    warehouse, tmp_path
):
    history_path = tmp_path / "warehouse" / "history=2025-01-01"
    warehouse.spark.sql(
        "SELECT 3L AS unique_key, 'Heat' AS complaint_type"
    ).write.parquet(str(history_path))
    history_df = warehouse.spark.read.parquet(str(history_path))

    def run_batch(batch_id, day):
        rows = [
            make_raw_row(2 * batch_id + n, at(day), incident_address="1 ELM ROW")
            for n in (0, 1)
        ]
        source = write_arrival_file(tmp_path / "inbox", batch_id, day, *rows)
        loads.stream_current_state(warehouse, source)
        monitors.stream_address_bursts(warehouse, source)
        monitors.stream_feed_health(warehouse, source, history_df)

    run_batch(0, "2025-01-15")
    january_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*=2025-01-01/*.parquet")
    }
    assert len(january_files) >= 4
    for path, content in january_files.items():
        path.write_bytes(bytes(len(content)))
    run_batch(1, "2025-03-15")
    for path, content in january_files.items():
        path.write_bytes(content)
    assert warehouse.read(loads.CURRENT_REQUESTS).count() == 4
    assert collect_sorted_rows(
        warehouse.read(monitors.ADDRESS_BURSTS), "first_key"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(
        warehouse.read(monitors.FEED_HEALTH), "updates_to_history"
    ) == [(0,), (1,)]

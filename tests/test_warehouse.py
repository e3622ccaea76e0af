"""Tests for warehouse table writes, including failure recovery."""

import datetime as dt
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from civitally.storage import folders, patches
from civitally.storage.scratch import create_scratch_folder, get_shared_folder
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.failures import reopen_warehouse, stopped_at
from tests.sample_data import make_df

JAN_1 = dt.date(2024, 1, 1)
JAN_2 = dt.date(2024, 1, 2)
FEB_1 = dt.date(2024, 2, 1)
EVENTS = Table("typed", "events", "id bigint, day date", "day", "month", by_load=True)
ROWS = [(1, JAN_1), (2, JAN_2), (3, FEB_1), (4, None)]


def events(warehouse, rows):
    return make_df(warehouse.spark, rows, EVENTS.schema)


def files(warehouse, pattern):
    return set(
        Path(urlsplit(warehouse.location(EVENTS)).path).glob(f"{pattern}/*.parquet")
    )


@pytest.fixture
def filled(warehouse):
    warehouse.replace(EVENTS, events(warehouse, ROWS))
    return warehouse


def test_table_is_empty_before_first_write_and_after_reset(warehouse):
    assert warehouse.read(EVENTS).dtypes == [("id", "bigint"), ("day", "date")]
    warehouse.append(EVENTS, events(warehouse, ROWS))
    warehouse.reset(EVENTS)
    assert (
        collect_sorted_rows(warehouse.read(EVENTS))
        == collect_sorted_rows(reopen_warehouse(warehouse).read(EVENTS))
        == []
    )


def test_append_with_same_load_id_overwrites_previous_attempt(filled):
    filled.append(EVENTS, events(filled, [(5, JAN_1), (6, None)]), "night")
    filled.append(EVENTS, events(filled, [(7, FEB_1)]), "night")
    assert collect_sorted_rows(reopen_warehouse(filled).read(EVENTS)) == [
        *ROWS,
        (7, FEB_1),
    ]
    assert collect_sorted_rows(filled.read_other_loads(EVENTS, "night")) == ROWS


def test_replace_days_preserves_other_days_and_files_in_other_partitions(filled):
    february_files = files(filled, "*/month=2024-02-01")
    filled.replace_days(EVENTS, events(filled, [(8, JAN_1), (9, JAN_2)]), [JAN_1])
    assert collect_sorted_rows(filled.read(EVENTS)) == [*ROWS[1:], (8, JAN_1)]
    assert files(filled, "*/month=2024-02-01") == february_files != set()


def test_replace_days_with_no_rows_clears_last_remaining_day_in_partition(filled):
    filled.replace_days(EVENTS, events(filled, []), [FEB_1])
    assert collect_sorted_rows(reopen_warehouse(filled).read(EVENTS)) == [
        (1, JAN_1),
        (2, JAN_2),
        (4, None),
    ]


def test_read_days_prunes_partitions_and_pushes_down_filter(filled):
    day_df = filled.read_days(EVENTS, [JAN_2])
    assert collect_sorted_rows(day_df) == [(2, JAN_2)]
    assert all("month=2024-01-01" in path for path in day_df.inputFiles())
    assert (
        "EqualTo(day,2024-01-02)"
        in day_df._jdf.queryExecution().executedPlan().toString()
    )


def test_files_are_sorted_by_day_after_replace_append_and_compact(warehouse):
    def assert_sorted():
        for path in files(warehouse, "*/*"):
            days = pq.ParquetFile(path).read()["day"].to_pylist()
            assert days == sorted(days)

    descending_df = events(
        warehouse, [(n, JAN_1.replace(day=31 - n)) for n in range(31)]
    )
    warehouse.replace(EVENTS, descending_df.coalesce(1))
    warehouse.append(EVENTS, descending_df, "night")
    assert_sorted()
    assert warehouse.compact(EVENTS, ["night"]) == 62
    assert_sorted()


def test_merge_moves_rows_between_partitions(filled):
    filled.append(EVENTS, events(filled, [(3, JAN_1)]))
    filled.merge(EVENTS, events(filled, [(3, JAN_2), (4, JAN_2), (5, None)]), ["id"])
    expected = [(1, JAN_1), (2, JAN_2), (3, JAN_2), (4, JAN_2), (5, None)]
    assert collect_sorted_rows(reopen_warehouse(filled).read(EVENTS)) == expected


def test_merge_recovers_from_failure_after_old_files_are_deleted(filled):
    with stopped_at("_move_in", EVENTS):
        filled.merge(EVENTS, events(filled, [(2, FEB_1)]), ["id"])
    for path in files(filled, "*/month=2024-01-01"):
        path.unlink()
    assert collect_sorted_rows(reopen_warehouse(filled).read(EVENTS)) == [
        (1, JAN_1),
        (2, FEB_1),
        (3, FEB_1),
        (4, None),
    ]


def test_merge_recovers_from_failure_between_file_moves(filled, monkeypatch):
    def fail_after_first_move(spark, moves, move_files=folders.move_files):
        move_files(spark, dict([min(moves.items())]))
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folders, "move_files", fail_after_first_move)
        filled.merge(EVENTS, events(filled, [(2, FEB_1), (3, None)]), ["id"])
    assert collect_sorted_rows(reopen_warehouse(filled).read(EVENTS)) == [
        (1, JAN_1),
        (2, FEB_1),
        (3, None),
        (4, None),
    ]


def test_merge_writes_once_and_rewrites_only_files_with_matching_keys(
    filled, monkeypatch
):
    filled.merge(EVENTS, events(filled, [(5, JAN_1)]), ["id"])
    original_files = {path: path.read_bytes() for path in files(filled, "*/*")}
    assert len(files(filled, "*/month=2024-01-01")) == 2
    monkeypatch.delattr(Warehouse, "_overwrite")
    filled.merge(EVENTS, events(filled, [(5, JAN_2), (6, JAN_2)]), ["id"])
    assert files(filled, "*/*") == set(original_files)
    assert (
        sum(path.read_bytes() != content for path, content in original_files.items())
        == 1
    )
    assert collect_sorted_rows(filled.read(EVENTS)) == [*ROWS, (5, JAN_2), (6, JAN_2)]


def test_merge_splits_large_file_across_tasks_even_with_duplicate_rows(
    filled, monkeypatch
):
    monkeypatch.setattr(patches, "ROWS_PER_TASK", 100)
    duplicates = [(None, JAN_1)] * 150 + [(7, JAN_2)] * 200
    filled.append(EVENTS, events(filled, [*duplicates, (5, JAN_1)]))
    filled.merge(EVENTS, events(filled, [(5, JAN_2), (6, FEB_1)]), ["id"])
    assert max(pq.read_metadata(path).num_rows for path in files(filled, "*/*")) <= 100
    expected_df = events(filled, [*ROWS, *duplicates, (5, JAN_2), (6, FEB_1)])
    assert collect_sorted_rows(
        reopen_warehouse(filled).read(EVENTS)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("scale", [1, 1_000, 100_000])
def test_merge_scales_task_count_and_bounds_task_size(scale):
    file_row_counts = [
        (f"file-{n}", count * scale)
        for n, count in enumerate([3, 400, 1, 1, 90, 700, 2] * 9)
    ]
    rows_by_task = Counter()
    for (_, count), allocation in zip(
        file_row_counts, patches._allocate_tasks(file_row_counts, cores=4), strict=True
    ):
        assert (allocation.tasks == 1) == (count <= patches.ROWS_PER_TASK)
        rows_by_task.update(
            {
                allocation.first_task + n: count / allocation.tasks
                for n in range(allocation.tasks)
            }
        )
    assert sorted(rows_by_task) == list(range(len(rows_by_task)))
    assert max(rows_by_task.values()) <= patches.ROWS_PER_TASK


def test_compaction_leaves_one_file_per_small_partition(filled):
    for load_id in ("first", "second"):
        filled.append(EVENTS, events(filled, ROWS), load_id)
    assert filled.compact(EVENTS, ["first", "second"]) == 12
    assert filled.compact(EVENTS, ["first", "second"]) == 0
    assert collect_sorted_rows(reopen_warehouse(filled).read(EVENTS)) == [
        row for row in ROWS for _ in range(3)
    ]
    assert len(files(filled, "*/*")) == 3


def test_compaction_into_later_load_recovers_from_failure_and_preserves_base(filled):
    base_files = files(filled, "load_id=base/*")
    filled.append(EVENTS, events(filled, [(5, JAN_1), (6, None)]), "first")
    filled.append(EVENTS, events(filled, [(7, JAN_2), (8, FEB_1)]), "second")
    with stopped_at("_overwrite", EVENTS, after=True):
        filled.compact(EVENTS, ["first"], into="second")
    warehouse = reopen_warehouse(filled)
    assert warehouse.loads(EVENTS) == ["base", "second"]
    assert collect_sorted_rows(warehouse.read_load(EVENTS, "second"), "id") == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    assert files(filled, "load_id=base/*") == base_files


def test_view_reflects_table_updates(filled):
    filled.publish_view("ids", "SELECT id FROM {events} WHERE id > 3", events=EVENTS)
    filled.append(EVENTS, events(filled, [(5, JAN_1)]))
    assert collect_sorted_rows(filled.spark.table(f"{filled.name}_marts.ids")) == [
        (4,),
        (5,),
    ]


def test_append_rejects_invalid_load_id(filled):
    with pytest.raises(ValueError, match="usable name"):
        filled.append(EVENTS, events(filled, ROWS), "../elsewhere")


def test_warehouses_cannot_share_catalog_name(filled, tmp_path):
    other_warehouse = Warehouse(filled.spark, str(tmp_path / "elsewhere"), filled.name)
    with pytest.raises(ValueError, match="another warehouse"):
        other_warehouse.replace(EVENTS, events(filled, []))
    with pytest.raises(ValueError, match="another warehouse"):
        other_warehouse.drop(EVENTS)
    assert collect_sorted_rows(filled.read(EVENTS)) == ROWS


def test_root_path_supports_spaces_and_percent_signs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "our 100% warehouse"), "oddly_placed")
    warehouse.replace(EVENTS, events(warehouse, ROWS))
    warehouse.merge(EVENTS, events(warehouse, [(1, JAN_2)]), ["id"])
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(EVENTS)) == [
        (1, JAN_2),
        *ROWS[1:],
    ]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "x").location.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

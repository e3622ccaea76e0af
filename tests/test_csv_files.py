"""Tests for reading, sharding and landing CSV files on disk. Corrupt records are synthetic."""

import datetime as dt
import gzip
import itertools
import json
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from civitally import schemas
from civitally.functions.csv_records import FIELD, OPENING_LINE
from civitally.plans import csv_loads, rebuilds
from civitally.sources import framing, record_files
from civitally.sources.csv_export import read_export_records
from civitally.sources.record_files import read_records, write_records
from civitally.sources.shards import read_shards
from civitally.storage import tables
from tests.comparison import collect_sorted_rows
from tests.sample_data import (
    EXPORT_HEADER,
    at,
    format_csv_record,
    export_record,
    make_df,
    make_raw_row,
)


def split_records(lines, block_size=3):
    blocks = (
        pa.array(batch, pa.string()) for batch in itertools.batched(lines, block_size)
    )
    texts = [
        text
        for framed in framing.frame_file(blocks)
        for text in framed.texts.to_pylist()
    ]
    return [text.removesuffix("\r") for text in texts]


def brute_force_split_records(lines):
    """Group lines into records, extending a line with an open quote to the shortest valid record, if any."""
    records, start = [], 0
    while start < len(lines):
        ends = (
            range(start + 2, len(lines) + 1)
            if re.fullmatch(OPENING_LINE, lines[start])
            else ()
        )
        record_pattern = rf"{FIELD}(?:,{FIELD})*+\r?"
        end = next(
            (
                e
                for e in ends
                if re.fullmatch(record_pattern, "\n".join(lines[start:e]))
            ),
            start + 1,
        )
        records.append("\n".join(lines[start:end]).removesuffix("\r"))
        start = end
    return records


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.text(',"a\r', max_size=4), max_size=14), st.integers(1, 8))
def test_framing_is_independent_of_block_size(lines, block_size):
    assert split_records(lines, block_size) == brute_force_split_records(lines)


def test_framing_rejects_oversized_record_but_tolerates_unclosed_quote(monkeypatch):
    monkeypatch.setattr(framing, "LONGEST_RECORD_BYTES", 50)
    lines = ['1,"open', *["plain"] * 40]
    assert split_records(lines) == lines
    with pytest.raises(ValueError, match="too long"):
        split_records([*lines, 'closed"'])


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.text(',"\n\ra '), min_size=1, max_size=4), min_size=1))
def test_framing_splits_any_valid_csv_into_records(rows):
    records = [format_csv_record(row) for row in rows]
    for line_ending in ("\n", "\r\n"):
        assert list(split_records(line_ending.join(records).split("\n"))) == records


def test_truncated_record_is_not_merged_with_adjacent_records():
    records = [
        '1,"cut off',
        "2,plain",
        "",
        '3,"quoted, fine"',
        '4,"two\nlines"',
        '5,"cut',
        "6,end",
    ]
    assert list(split_records("\n".join(records).split("\n"))) == records


def group_texts_by_file(records_df):
    texts_by_file = {}
    for name, _, text in collect_sorted_rows(
        records_df, "file_name", "line_id", "line_text"
    ):
        texts_by_file.setdefault(name, []).append(text)
    return texts_by_file


@pytest.mark.parametrize("compress", [False, True])
def test_arbitrary_records_round_trip_through_shards(spark, tmp_path, compress):
    texts = [
        'he"ad',
        "",
        "bare\nbreak",
        '"open',
        'close"',
        "cr\r",
        '"a\n\nb",\xe9',
        "x" * 300_000,
    ]
    rows = [
        (n, name, text)
        for name in ("a.csv", "in/\xe9 [*].gz")
        for n, text in enumerate(texts)
    ]
    for _ in range(2):
        csv_loads.shard_export(
            make_df(spark, rows, schemas.FILE_RECORDS), str(tmp_path), 1, compress
        )
    actual = collect_sorted_rows(
        read_shards(spark, str(tmp_path)), "row_in_shard", "file_name", "line_text"
    )
    assert actual == sorted(row for row in rows if row[0] > 0)


@pytest.mark.parametrize("suffix", ["", ".gz"])
def test_records_round_trip_through_regular_files(spark, tmp_path, suffix):
    texts = [*(f'{n},"a\n""{n}""",\xe9' for n in range(200)), '"open', 'a"b', "end"]
    names = [name + suffix for name in ("_a+b %41.csv", "in/[b].csv", "in/.c.csv")]
    rows = [
        (n, name, text)
        for name in names
        for n, text in enumerate([*texts, 'close"', "a\nb"])
    ]
    folder = tmp_path / "new folder"
    write_records(make_df(spark, rows, schemas.FILE_RECORDS), str(folder), bool(suffix))
    assert all((folder / name).is_file() for name in names)
    records_df = read_records(spark, str(folder), recursive=True)
    assert group_texts_by_file(records_df) == dict.fromkeys(names, [*texts, "", ""])
    assert (
        collect_sorted_rows(records_df.filter("line_id = 0"), "line_text")
        == [(texts[0],)] * 3
    )
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("MapInArrow") == 1


def test_uncompressed_file_yields_same_records_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    rng = random.Random(5)
    sample_records = [
        "1,plain",
        "",
        '2,"a\nb\n",x',
        '3,"cut',
        '"\n","\n"',
        'stray"',
        '4,"q",\xe9\r',
    ]
    contents = {
        "mixed.csv": "\n".join(rng.choices(sample_records, k=900)),
        "never certain.csv": "\n".join(f'{n},"\n{n}\n",x' for n in range(150)),
        "long.csv": "\n".join(
            ["a,b", '1,"first', *map(str, range(600)), 'last",x', "2,y"]
        ),
        "never closed.csv": "\n".join(['1,"first', *map(str, range(600)), '2,"y"']),
        "unquoted.csv": "\n".join(f"{n},plain" for n in range(150)),
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(f"{text}\n".encode())
    expected = {
        name: list(split_records(text.split("\n"))) for name, text in contents.items()
    }
    assert group_texts_by_file(read_records(session, str(tmp_path))) == expected


def test_large_gzip_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_files, "_GZIP_BYTES_PER_TASK", 100)
    texts = [f"{n},{n * n}" for n in range(300)]
    (tmp_path / "large.csv.gz").write_bytes(gzip.compress("\n".join(texts).encode()))
    records_df = read_records(spark, str(tmp_path))
    assert group_texts_by_file(records_df) == {"large.csv.gz": texts}
    assert records_df.select(spark_partition_id()).distinct().count() > 1


def test_prevents_path_traversal_via_file_name(spark, tmp_path):
    records_df = make_df(
        spark, [(n, "../../outside.csv", "x") for n in (1, 2)], schemas.FILE_RECORDS
    )
    with pytest.raises(ValueError, match="does not name a file"):
        write_records(records_df, str(tmp_path / "inner" / "parts"))
    csv_loads.shard_export(records_df, str(tmp_path / "inner" / "shards"))
    assert [path.name for path in tmp_path.iterdir()] == ["inner"]
    assert {path.name for path in (tmp_path / "inner").iterdir()} == {"parts", "shards"}


@pytest.fixture
def export(tmp_path):
    created = at("2024-03-09 08:00")
    records = [
        EXPORT_HEADER,
        export_record(
            make_raw_row(1, created, status="Open", borough="03 BRONX", latitude=40.7)
        ),
        '9,"cut inside quotes',
        export_record(make_raw_row(2, created, latitude="N/A")),
        export_record(make_raw_row(3, created, descriptor='a, "b"\nc')),
        "4,too,short",
        "",
    ]
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "all.csv.gz").write_bytes(
        gzip.compress("".join(f"{r}\n" for r in records).encode())
    )
    return str(folder)


def test_bulk_load_skips_corrupt_records_and_resets_tables(warehouse, export):
    assert csv_loads.load_export(warehouse, export) == 3
    rebuilds.backfill_requests(warehouse)
    assert csv_loads.load_export(warehouse, export) == 3
    raw_df = warehouse.read(tables.RAW_REQUESTS)
    assert collect_sorted_rows(
        raw_df, "unique_key_str", "descriptor", "borough", "latitude"
    ) == [
        ("1", None, "03 BRONX", 40.7),
        ("2", None, None, None),
        ("3", 'a, "b"\nc', None, None),
    ]
    assert warehouse.read(tables.REQUESTS).isEmpty()


def test_bulk_load_reads_all_files_regardless_of_name(warehouse, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    content = f"{EXPORT_HEADER}\n{export_record(make_raw_row(1, None))}\n".encode()
    (folder / "requests.txt").write_bytes(content)
    (folder / "000001.gz").write_bytes(gzip.compress(content))
    assert csv_loads.load_export(warehouse, str(folder)) == 2


def test_missing_export_leaves_tables_unchanged(warehouse, export, tmp_path):
    csv_loads.load_export(warehouse, export)
    with pytest.raises(FileNotFoundError):
        csv_loads.load_export(warehouse, str(tmp_path / "mistyped"))
    assert warehouse.read(tables.RAW_REQUESTS).count() == 3


def test_quarantines_records_skipped_by_load(spark, warehouse, export):
    report_df = csv_loads.quarantine_export(
        warehouse, read_export_records(spark, export)
    )
    assert collect_sorted_rows(report_df) == [("all.csv.gz", 3, 3)]
    corrupt_df = warehouse.read(csv_loads.CORRUPT_RECORDS)
    assert collect_sorted_rows(
        corrupt_df, "record_number", "reason", "field_count"
    ) == [
        (2, "broken_quoting", None),
        (5, "too_few_fields", 3),
        (6, "empty", None),
    ]


def test_shards_start_with_header_and_preserve_all_source_records(spark, tmp_path):
    shards_by_size = {80: 40, 100: 34, 41: 21, 5: 5, 0: 0}
    rows = [
        (n, f"{size}.csv", f"row {n}")
        for size in shards_by_size
        for n in range(size + 1)
    ]
    folder = tmp_path / "new" / "shards"
    report_df = csv_loads.shard_export(
        make_df(spark, rows, schemas.FILE_RECORDS), str(folder)
    )
    assert (
        dict(collect_sorted_rows(report_df, "data_records", "shards")) == shards_by_size
    )
    for size, shard_count in shards_by_size.items():
        paths = sorted(folder.glob(f"*={size}.csv/*.csv"))
        shards = [path.read_text().splitlines() for path in paths]
        assert [lines[0] for lines in shards] == ["row 0"] * shard_count
        data_lines = [line for lines in shards for line in lines[1:]]
        assert data_lines == [f"row {n + 1}" for n in range(size)]


def test_shard_is_not_split_by_max_records_per_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    records_df = make_df(
        session, [(n, "a.csv", str(n)) for n in range(6)], schemas.FILE_RECORDS
    )
    csv_loads.shard_export(records_df, str(tmp_path), shards=1)
    assert (tmp_path / "source=a.csv" / "part_01.csv").read_text().split() == list(
        "012345"
    )


def test_chunk_payloads_use_per_file_headers_as_keys(warehouse, tmp_path):
    folder = tmp_path / "chunks"
    (folder / "old").mkdir(parents=True)
    (folder / "a.csv").write_text("i,x\n1,\n\n2\n3,c,d\n")
    (folder / "B.CSV").write_bytes(b"x,i\r\ne,4\r\n")
    (folder / "notes.txt").write_text("i\n5\n")
    (folder / "old" / "c.csv").write_text("i\n6\n")
    report_df = csv_loads.land_chunks(warehouse, str(folder), dt.date(2025, 6, 1))
    assert collect_sorted_rows(report_df) == [("B.CSV", 1), ("a.csv", 3)]
    landed_df = warehouse.read(tables.RAW_PAYLOADS)
    payloads = collect_sorted_rows(
        landed_df, "file_name", "row_number_in_file", "to_json(raw_payload)"
    )
    assert [
        (name, row_number, json.loads(text)) for name, row_number, text in payloads
    ] == [
        ("B.CSV", 1, {"i": "4", "x": "e"}),
        ("a.csv", 1, {"i": "1", "x": ""}),
        ("a.csv", 2, {"i": "2", "x": None}),
        ("a.csv", 3, {"i": "3", "x": "c", "null": ["d"]}),
    ]


def test_land_chunks_includes_dot_and_underscore_prefixed_files(warehouse, tmp_path):
    names = [".c.csv", "_b.CSV", "a.csv"]
    (tmp_path / "chunks").mkdir()
    for name in [*names, "_notes.txt"]:
        (tmp_path / "chunks" / name).write_text("i\n1\n")
    report_df = csv_loads.land_chunks(warehouse, str(tmp_path / "chunks"))
    assert collect_sorted_rows(report_df) == [(name, 1) for name in names]


def test_split_and_land_reconciles_record_counts(warehouse, export, tmp_path):
    parts_path = tmp_path / "parts"
    report_df = csv_loads.split_and_land(
        warehouse, export, str(parts_path), load_id="once"
    )
    assert collect_sorted_rows(report_df) == [("all.csv.gz", 6, 4, 2)]
    (parts_path / "source=all.csv.gz" / "_left over.csv").write_text("i\n1\n")
    with pytest.raises(RuntimeError, match="do not add up"):
        csv_loads.split_and_land(warehouse, export, str(parts_path), load_id="once")


def test_land_chunks_rejects_missing_folder_but_accepts_empty_folder(
    warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        csv_loads.land_chunks(warehouse, str(tmp_path / "missing"))
    assert csv_loads.land_chunks(warehouse, str(tmp_path)).isEmpty()
    assert warehouse.loads(tables.RAW_PAYLOADS) == []

"""Small synthetic tables for the tests. Malformed values are intentional."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from civitally import schemas
from civitally.operators.requests import parse_requests
from civitally.sources.csv_export import EXPORT_WIDTH, RAW_POSITIONS
from civitally.sources.dataset import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a raw requests DataFrame from ``make_raw_row`` rows."""
    return make_df(spark, rows, schemas.RAW_REQUESTS)


def make_requests_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Parse ``make_raw_row`` rows into a requests DataFrame with typed columns."""
    return parse_requests(make_raw_df(spark, rows))


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 timestamp."""
    return dt.datetime.fromisoformat(text)


def format_us_timestamp(value: dt.datetime | str | None) -> str | None:
    """Format a datetime in the raw table's US format. Return strings and None unchanged."""
    return (
        value.strftime("%m/%d/%Y %I:%M:%S %p")
        if isinstance(value, dt.datetime)
        else value
    )


def make_raw_row(
    key: object, created: object, closed: object = None, **columns: object
) -> dict:
    """Build a row of the raw requests table."""
    return {
        "unique_key_str": None if key is None else str(key),
        "created_date_str": format_us_timestamp(created),
        "closed_date_str": format_us_timestamp(closed),
        **columns,
    }


def format_csv_record(fields: Iterable[object]) -> str:
    """Format fields as a single CSV record, quoting them as needed."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def export_record(row: Mapping) -> str:
    """Format a raw row as a bulk export CSV record."""
    values_by_position = dict(zip(RAW_POSITIONS, map(row.get, schemas.RAW_COLUMNS)))
    return format_csv_record(
        values_by_position.get(position) for position in range(1, EXPORT_WIDTH + 1)
    )


EXPORT_HEADER = format_csv_record(
    f"Field {position}" for position in range(1, EXPORT_WIDTH + 1)
)


def write_data_folder(
    folder: str, tables: Mapping[str, list], base_folder: str | None = None
) -> str:
    """Write each table to ``folder`` as Parquet, prepending rows from ``base_folder`` if given."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        if base_folder:
            base_table = pq.read_table(os.path.join(base_folder, f"{name}.parquet"))
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate all six tables with low cardinality so ties, duplicates and boundaries are common."""
    rng = random.Random(seed)
    history = [
        _generate_request(rng, at("2024-10-20"), 73, range(300)) for _ in range(700)
    ]
    return {
        "raw_requests": history + rng.sample(history, 40) + [{}],
        "raw_arrivals": _generate_arrivals(rng),
        "export_lines": _generate_export_lines(rng),
        "chunk_lines": _assign_record_ids(_CHUNK_FILES),
        "api_pages": _generate_pages(rng),
        "raw_payloads": _generate_payloads(rng),
    }


_EDGE_CASE_KEYS = [
    *(None, "", "X7", "7,000"),
    *(" 7 ", "007", "6.5", "7.4", "-2.5", "1e2", "+8", ".5", "9" * 30),
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "12/31/2024",
        " 12/31/2024 01:00:00 AM",
        "02/30/2024 09:00:00 AM",
    ),
    *("12/31/2024 13:00:00 PM", "12/31/2024 00:10:00 AM", "12/31/2024 01:00:00 AM\n"),
    *("3/10/2024 2:30:00 am", "11/3/2024 1:30:00 Am", "12/31/2024 12:00:00 AM"),
]
_DURATIONS = [0, 1, -1, 3600, 86_400, 86_401, 604_800, 2_592_000, -864_000, 315_360_000]
_TYPES = (
    ["Noise"] * 6
    + ["Heat"] * 3
    + ["noise", " Noise\xa0", "Caf\xe9", "Cafe\u0301", "", None]
)
_BOROUGHS = [
    *("03 BRONX", "BRONX", "QUEENS", "STATEN ISLAND"),
    *("Bronx", "QUEENS ", "0 Unspecified", None),
]
_ADDRESSES = [
    *["1 ELM ROW"] * 5,
    *(" 1  elm row ", "2 OAK ROW", "2 oak row", "3\xa0ASH ROW", " ", None),
]
_DESCRIPTORS = [None, " a, b ", 'say "no"', "one\n\ntwo,\n", "cr\r\nlf", "\\", "#"]
_POINTS = [
    *[(40.75 + 0.0004 * step, -73.9) for step in range(6)] * 3,
    *[(40.75, -73.9011), (40.0, -75.0), (41.0, -73.0), (0.0, 0.0), (None, -73.9)],
    (float("nan"), float("inf")),
]


def _generate_request(
    rng: random.Random, start: dt.datetime, days: int, keys: range
) -> dict:
    day_offset = rng.choice(
        [days - 1, days - 4, rng.randrange(days), rng.randrange(days)]
    )
    created = start + dt.timedelta(
        day_offset, hours=rng.randrange(6), seconds=rng.choice([0, 0, 1])
    )
    closed = created + dt.timedelta(seconds=rng.choice(_DURATIONS))
    latitude, longitude = rng.choice(_POINTS)
    return make_raw_row(
        rng.choice(_EDGE_CASE_KEYS if rng.random() < 0.2 else keys),
        rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else created,
        rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.3 else closed,
        agency=rng.choice(["BQN", "BQN", "bqn", "ZZZ", "", None]),
        complaint_type=rng.choice(_TYPES),
        descriptor=rng.choice(_DESCRIPTORS),
        incident_zip=rng.choice(
            ["00110", "00110", "99999", "00000", "1234", "12345\n", None]
        ),
        incident_address=rng.choice(_ADDRESSES),
        status=rng.choice(
            ["Open", "Open", "Pending", "Closed", "Closed", "closed", None]
        ),
        borough=rng.choice(_BOROUGHS),
        latitude=latitude,
        longitude=longitude,
    )


def _generate_arrivals(rng: random.Random) -> list[dict]:
    day_offsets = [0, 0, 1, 3, 7, 8, 14, 15, 30, 31, 37, 84, 90]
    hour_offsets = [1, 1, 3, 5]
    return [
        {
            "arrival_id": arrival_id,
            "arrived_at": at("2025-01-01")
            + dt.timedelta(rng.choice(day_offsets), hours=rng.choice(hour_offsets)),
            **_generate_request(rng, at("2024-12-28"), 7, range(250, 450)),
        }
        for arrival_id in rng.sample(range(-300, 3000), 600)
    ]


def _assign_record_ids(files: Mapping[str, list[str]]) -> list[tuple]:
    """Flatten files into record table rows with sparse IDs that interleave across files."""
    return [
        (position * 30_000 - 100_000 + file_index, name, text)
        for file_index, (name, texts) in enumerate(files.items())
        for position, text in enumerate(texts)
    ]


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def generate_record() -> str:
        text = export_record(
            _generate_request(rng, at("2024-12-20"), 20, range(200, 500))
        )
        corrupt_variants = ["", text + ",", text[:30]]
        corrupt_variants += [text + '"', f'"{text}', f"{text}\n{text}", text + "\r"]
        return rng.choice(corrupt_variants) if rng.random() < 0.3 else text

    return _assign_record_ids(
        {
            "odd one%.csv.gz": [EXPORT_HEADER]
            + [generate_record() for _ in range(130)],
            "../no header.csv.gz": [generate_record() for _ in range(42)],
            "bare.csv.gz": [""],
        }
    )


_CHUNK_FILES = {
    "a b.csv": [
        "Unique Key,Status,Latitude",
        *("1,Open,40.7", "", "2", '3,"a\n""b""",,x,', 'x"y', ",,"),
    ],
    "B.CSV": [
        'Status,"Unique Key",Status,,null',
        "Open,4,Closed",
        "Open,5",
        "a,b,c,d,e,f",
    ],
    "broken.csv": ['Unique "Key', "6", "7"],
    "blank.csv": ["", "Unique Key", "8"],
    "_lone.csv": ["Unique Key", " 9 ", '""'],
    "deep/c.csv": ["Unique Key", "10"],
    "notes.csv.txt": ["Unique Key", "11"],
}


def _generate_service_record(rng: random.Random, day: dt.date) -> dict:
    day += dt.timedelta(rng.choice([0, 0, 0, 1]))
    time_suffixes = [
        "",
        "T02:30",
        " 12:00:07.900",
        "T23:59:59Z",
        "T00:00:00+05:00",
        "T24:00:00",
        "T8:00",
    ]
    timestamps = [f"{day}{suffix}" for suffix in time_suffixes] + [
        None,
        "",
        "2025",
        "2025-02-30",
        20250309,
    ]
    coordinates = ["40.7", " -73.9 ", 40.5, 7, None, "bad", "NaN", "1d", True]
    record = {
        "unique_key": rng.choice(
            [*_EDGE_CASE_KEYS, 12, 12.5, *map(str, range(10, 40))]
        ),
        "created_date": rng.choice(timestamps),
        "closed_date": rng.choice(timestamps),
        "agency": rng.choice(["BQN", None, 5, False, ["x"]]),
        "complaint_type": rng.choice(_TYPES),
        "status": rng.choice(["Open", "Closed"]),
        "borough": rng.choice(_BOROUGHS),
        "latitude": rng.choice(coordinates),
        "longitude": rng.choice(coordinates),
        "location": rng.choice(
            ["here", None, {}, {"latitude": "40.6", "longitude": -74.25}]
        ),
        "location.latitude": "dotted",
        "extra": {"deep": {"deeper": 1}, "list": [{"a": 1}]},
    }
    return {key: value for key, value in record.items() if rng.random() < 0.85}


def _generate_pages(rng: random.Random) -> list[tuple]:
    invalid_bodies = [
        None,
        "",
        "{}",
        "[1]",
        "[{},null]",
        '["{}"]',
        "[{}",
        "[{}] x",
        "[{}]]",
        "<html>",
    ]
    pages = []
    for fetch_id in range(50):
        day = dt.date(2025, 3, rng.randrange(7, 12))
        page_sizes = [3] * rng.randrange(4) + [
            rng.choice([0, 1, 2, 2, 4])
        ] * rng.choice([1, 2])
        for page_index, size in enumerate(page_sizes):
            body = json.dumps(
                [_generate_service_record(rng, day) for _ in range(size)], indent=1
            )
            body = rng.choice(invalid_bodies) if rng.random() < 0.1 else body
            status = rng.choice([200] * 20 + [None, 500])
            if rng.random() < 0.95:
                limit = rng.choice([3] * 20 + [6])
                pages.append((fetch_id, 3 * page_index, limit, day, status, body))
    return pages


def _generate_payloads(rng: random.Random) -> list[tuple]:
    day = dt.date(2025, 3, 9)
    csv_payload = '{"Unique Key": 5, "Status": "", "Latitude": "1"}'
    edge_case_payloads = ["[]", "7", "null", "{", "{} x", "{}", csv_payload]
    return [
        (
            day + dt.timedelta(rng.randrange(2)),
            rng.choice(["API_20250309.json", "api_x.json", "late.csv", "APIx.csv"]),
            rng.randrange(-1, 12),
            rng.choice(
                [
                    rng.choice(edge_case_payloads),
                    json.dumps(_generate_service_record(rng, day)),
                ]
            ),
        )
        for _ in range(150)
    ]

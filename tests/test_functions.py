"""Edge-case tests for column functions. All test strings are synthetic."""

import datetime as dt
import itertools
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from civitally.functions import csv_records, json_values, numbers, text, times
from civitally.sources.csv_export import build_text_schema
from civitally.sources.payloads import resolve_coordinates
from tests.sample_data import at, format_csv_record, make_df


def apply(spark, column_fn, inputs):
    df = make_df(spark, [(value,) for value in inputs], "value string")
    return dict(df.select("value", column_fn(col("value"))).collect())


def check(spark, column_fn, expected):
    assert apply(spark, column_fn, expected) == expected


def test_try_number_rounds_numeric_strings_to_nearest_integer(spark):
    valid = {
        "007": 7,
        " 7 ": 7,
        "7.4": 7,
        "6.5": 7,
        "-6.5": -7,
        "+7.": 7,
        ".5": 1,
        "7e2": 700,
    }
    boundary = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "1e-999999999": 0}
    invalid = ["", " ", "7,000", "X7", "7d", "\t7", "7\n", "NaN", None]
    invalid += ["1e999999999", str(2**63)]
    check(spark, numbers.try_number, valid | boundary | dict.fromkeys(invalid))


def test_try_double_parses_numeric_strings_and_special_values(spark):
    valid = {" 40.5 ": 40.5, "-7e1": -70.0, "Infinity": math.inf}
    check(
        spark,
        numbers.try_double,
        valid | dict.fromkeys(["N/A", "", "1d", "0x1p3", "inf"]),
    )
    assert math.isnan(apply(spark, numbers.try_double, ["NaN"])["NaN"])


def test_try_us_timestamp_preserves_wall_clock_time(spark):
    valid = {
        "03/10/2024 02:30:00 AM": at("2024-03-10 02:30"),
        "3/9/2024 8:05:07 pm": at("2024-03-09 20:05:07"),
        "12/12/2024 12:12:12 AM": at("2024-12-12 00:12:12"),
        "02/29/2024 12:00:00 PM": at("2024-02-29 12:00"),
        "01/01/1900 11:59:59 PM": at("1900-01-01 23:59:59"),
    }
    invalid = [
        *("02/30/2024 09:00:00 AM", "03/09/2024 13:00:00 PM", "03/09/2024 00:00:00 AM"),
        *(
            "03/09/2024 08:60:00 AM",
            "03/09/2024 08:00:60 AM",
            " 03/09/2024 08:00:00 AM",
        ),
        *("03/09/2024", "03/09/24 08:00:00 AM", "", None),
    ]
    check(spark, times.try_us_timestamp, valid | dict.fromkeys(invalid))


def test_iso_to_us_text_drops_fractional_seconds_and_timezone_without_shifting(spark):
    valid = {
        "2025-06-14T00:00:09.900": "06/14/2025 12:00:09 AM",
        "2025-06-14T13:05:00Z": "06/14/2025 01:05:00 PM",
        "2025-06-14 13:05+05:00": "06/14/2025 01:05:00 PM",
        "2025-06-14": "06/14/2025 12:00:00 AM",
        "2025-03-09T02:30:00": "03/09/2025 02:30:00 AM",
    }
    invalid = [
        None,
        "",
        "bad",
        "2025",
        "2025-06",
        "2025-02-30",
        "2025-06-14T24:00",
        "2025-6-14",
    ]
    check(spark, times.iso_to_us_text, valid | dict.fromkeys(invalid, ""))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(dt.datetime(1000, 1, 1)), min_size=20, max_size=50))
def test_timestamps_round_trip_through_us_text(spark, timestamps):
    expected = {
        timestamp.isoformat(): timestamp.replace(microsecond=0)
        for timestamp in timestamps
    }
    check(
        spark, lambda iso: times.try_us_timestamp(times.iso_to_us_text(iso)), expected
    )


def test_durations_ignore_daylight_saving(spark):
    start = times.timestamp_ntz_literal(at("2024-03-10 01:00"))
    end = times.timestamp_ntz_literal(at("2024-03-10 04:00"))
    durations = times.seconds_between(start, end), times.hours_between(end, start)
    assert tuple(spark.range(1).select(*durations).first()) == (3 * 3600, -3.0)


def test_boroughs_and_addresses_are_cleaned(spark):
    boroughs = {
        "03 BRONX": "BRONX",
        "STATEN ISLAND": "ISLAND",
        "1\xa0Bronx": "1\xa0Bronx",
    }
    check(spark, text.last_token, boroughs | dict.fromkeys(["QUEENS ", "", None]))
    check(
        spark, text.normal_address, {" 1  ca\xf1a   row ": "1 CA\xd1A ROW", "  ": None}
    )


def test_field_count_requires_well_formed_csv_records(spark):
    expected_counts = {"a": 1, ",": 2, '"a,b",c': 2, '"a\n""b""",': 2, '""': 1}
    expected_counts['"' + "x," * 200_000 + '"'] = 1
    malformed = ["", 'a"b', '"a"b', '"a', ' "a"', "a\nb", "a\r"]
    check(spark, csv_records.field_count, expected_counts | dict.fromkeys(malformed))


def test_split_fields_and_parse_fields_round_trip_csv_records(spark):
    chars = ["", *' ,"\n\r\\#a\t\0', chr(0xE9), chr(0xFEFF), chr(0xFFFF), chr(0x1F600)]
    fields = {"".join(triple) for triple in itertools.product(chars, repeat=3)}
    rows = [(field, field, field) for field in fields]
    records = {format_csv_record(row): row for row in rows}
    split = apply(spark, csv_records.split_fields, records)
    parsed = apply(
        spark,
        lambda record: csv_records.parse_fields(record, build_text_schema(3)),
        records,
    )
    for record, row in records.items():
        assert tuple(split[record]) == row
        assert tuple(parsed[record]) == tuple(field or None for field in row)


def test_parse_payload_accepts_only_single_complete_json_values(spark):
    expected_types = {
        "{}": "object",
        " [1]\n": "array",
        '"1"': "string",
        "1.5": "number",
        "null": "null",
    }
    invalid = dict.fromkeys(["", "{", "[1] x", "[1]]", "1,2", None])
    parse = json_values.parse_payload
    check(
        spark,
        lambda value: json_values.json_type(parse(value)),
        expected_types | invalid,
    )
    check(
        spark,
        lambda value: json_values.json_field(parse(value), "$.a"),
        {'{"a":1,"a":2}': "2"},
    )


NESTED = {"location": {"latitude": "40.6", "longitude": "-74.0"}}


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ({"latitude": "40.7", "longitude": -73.9, **NESTED}, (40.7, -73.9)),
        ({"latitude": "1", **NESTED}, (40.6, -74.0)),
        ({"latitude": None, "longitude": "-73.9", **NESTED}, (None, -73.9)),
        ({"latitude": "bad", "longitude": "-73.9"}, (None, -73.9)),
        ({"latitude": "40.7", "location": "text"}, (None, None)),
    ],
)
def test_resolve_coordinates_selects_source_by_key_presence(spark, record, expected):
    payload = json_values.parse_payload(lit(json.dumps(record)))
    assert (
        tuple(spark.range(1).select(*resolve_coordinates(payload).values()).first())
        == expected
    )

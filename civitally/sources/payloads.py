"""Flatten JSON payloads from the Variant column ``raw_payload`` into the raw table schema."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from civitally import schemas
from civitally.functions.json_values import has_field, json_field, parse_payload
from civitally.functions.numbers import try_double
from civitally.functions.text import blank_to_null
from civitally.functions.times import iso_to_us_text
from civitally.storage.scratch import spread


def is_service_payload() -> Column:
    """Return whether a landing row came from the API rather than a CSV file."""
    return col("file_name").startswith("API_")


def with_parsed_payload(landing_df: DataFrame) -> DataFrame:
    """Parse a landing table's ``raw_payload`` from text to Variant, unless it already is one."""
    if dict(landing_df.dtypes)["raw_payload"] == "variant":
        return landing_df
    # Using a generator ensures the text is parsed only once, regardless of downstream filters.
    parsed = explode(array(parse_payload(col("raw_payload"))))
    return spread(landing_df, "file_name", "row_number_in_file").withColumn(
        "raw_payload", parsed
    )


def resolve_coordinates(payload: Column) -> dict[str, Column]:
    """Extract the latitude and longitude from an API record.

    The top-level fields take precedence if both keys exist, even when their values are null or
    invalid. Otherwise, fall back to the nested ``location`` object.
    """
    has_flat_pair = has_field(payload, "$.latitude") & has_field(payload, "$.longitude")

    def extract_coordinate(name: str) -> Column:
        flat = json_field(payload, f"$.{name}")
        nested = json_field(payload, f"$.location.{name}")
        return try_double(when(has_flat_pair, flat).otherwise(nested))

    return {name: extract_coordinate(name) for name in schemas.COORDINATE_COLUMNS}


@functools.cache
def _extract_service_columns() -> dict[str, Column]:
    payload = col("raw_payload")
    return {
        "unique_key_str": json_field(payload, "$.unique_key"),
        "created_date_str": iso_to_us_text(json_field(payload, "$.created_date")),
        "closed_date_str": iso_to_us_text(json_field(payload, "$.closed_date")),
        **{
            name: json_field(payload, f"$.{name}")
            for name in schemas.DESCRIPTIVE_COLUMNS
        },
        **resolve_coordinates(payload),
    }


@functools.cache
def _extract_chunk_columns() -> dict[str, Column]:
    def extract_field(column: str) -> Column:
        header = column.removesuffix("_str").replace("_", " ").title()
        return json_field(col("raw_payload"), f"$['{header}']")

    return {
        **{
            name: blank_to_null(extract_field(name))
            for name in schemas.RAW_TEXT_COLUMNS
        },
        **{
            name: try_double(extract_field(name)) for name in schemas.COORDINATE_COLUMNS
        },
    }


def flatten_api_records(records: DataFrame) -> DataFrame:
    """Flatten each API payload into the 15 raw columns. Unknown keys are ignored."""
    return records.withColumns(_extract_service_columns()).drop("raw_payload")


def flatten_landed_payloads(landing_df: DataFrame) -> DataFrame:
    """Flatten each landed payload into the 15 raw columns using its source's field mapping."""
    is_service = is_service_payload()
    service_cols = _extract_service_columns()
    chunk_cols = _extract_chunk_columns()
    columns = {
        name: when(is_service, service_cols[name]).otherwise(chunk_cols[name])
        for name in schemas.RAW_COLUMNS
    }
    return landing_df.withColumns(columns).drop("raw_payload")

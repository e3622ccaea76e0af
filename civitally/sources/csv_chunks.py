"""Readers for folders of CSV chunks, where each file has its own header."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size, to_variant_object, when

from civitally.functions.csv_records import is_well_quoted, split_fields
from civitally.operators.joins import broadcast_if_small
from civitally.sources.csv_export import row_number_in_file
from civitally.sources.record_files import read_records

# Payload key for any fields beyond the header's column count.
EXTRA_FIELDS_KEY = "null"


def read_chunk_records(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Read records from a folder's ``.csv`` files (case-insensitive). The folder must exist."""
    return read_records(spark, folder, "*.csv", recursive)


def _is_readable(record: Column) -> Column:
    return (record != "") & is_well_quoted(record)


def _header_positions(records_df: DataFrame) -> DataFrame:
    """Return the column count and each column name's last index, per file with a valid header."""
    return (
        records_df.groupBy("file_name")
        .agg(expr("min_by(line_text, line_id) AS header_text"))
        .filter(_is_readable(col("header_text")))
        .select("file_name", split_fields(col("header_text")).alias("names"))
        .selectExpr(
            "file_name",
            "size(names) AS width",
            """map_from_entries(transform(
                array_distinct(names),
                name -> (name, int(size(names) - array_position(reverse(names), name)))
            )) AS positions""",
        )
    )


def build_chunk_payloads(records_df: DataFrame) -> DataFrame:
    """Convert each data record to a JSON object keyed by its file's header, numbered per file.

    Values remain untrimmed strings. Missing fields are null, extra fields are collected in an
    array, and duplicate column names take the last value. Records that are empty or have
    malformed quoting are skipped, as are files with an empty or malformed header.
    """
    numbered_df = row_number_in_file(records_df.filter(_is_readable(col("line_text"))))
    with_extra_fields_sql = f"""map_concat(
        CAST(map_filter(named, (name, text) -> name <> '{EXTRA_FIELDS_KEY}') AS map<string, variant>),
        map('{EXTRA_FIELDS_KEY}', CAST(slice(fields, width + 1, size(fields)) AS variant)))"""
    payload = when(
        size("fields") <= col("width"), to_variant_object("named")
    ).otherwise(to_variant_object(expr(with_extra_fields_sql)))
    return (
        numbered_df.join(broadcast_if_small(_header_positions(records_df)), "file_name")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn(
            "named", expr("transform_values(positions, (name, n) -> get(fields, n))")
        )
        .select("file_name", "row_number_in_file", payload.alias("raw_payload"))
    )


def skipped_records(records_df: DataFrame) -> DataFrame:
    """Count the data records that ``build_chunk_payloads`` skips in each file."""
    skip_count_sql = (
        "if(min_by(is_readable, line_id), count_if(NOT is_readable), count(*) - 1)"
    )
    flagged_df = records_df.withColumn("is_readable", _is_readable(col("line_text")))
    return flagged_df.groupBy("file_name").agg(
        expr(skip_count_sql).alias("skipped_records")
    )


def land_csv_payloads(records_df: DataFrame, load_date: dt.date) -> DataFrame:
    """Convert chunk records to landing table rows, adding the run's ``load_date``."""
    return build_chunk_payloads(records_df).select(
        lit(load_date).alias("load_date"), "*"
    )

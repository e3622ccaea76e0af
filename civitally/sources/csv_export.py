"""Read the bulk export: wide CSV files whose fields are mapped by position rather than by name.

The operators in this module take a DataFrame of records (``line_id``, ``file_name``,
``line_text``), as returned by ``read_records``. The first record of each file is its header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, when

from civitally import schemas
from civitally.functions.csv_records import field_count, is_valid_record, parse_fields
from civitally.functions.numbers import try_double
from civitally.functions.text import case_when
from civitally.operators.joins import broadcast_if_small
from civitally.operators.ordered import number_rows
from civitally.sources.record_files import read_records
from civitally.storage.scratch import spread

# Number of fields in an export record, and the 1-based positions of the 15 raw columns.
EXPORT_WIDTH = 52
RAW_POSITIONS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 19, 24, 51, 52)


def data_records(records: DataFrame) -> DataFrame:
    """Return all records except each file's header."""
    headers = records.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    return records.join(
        broadcast_if_small(headers), ["file_name", "line_id"], "left_anti"
    )


def row_number_in_file(records: DataFrame) -> DataFrame:
    """Drop headers and number each file's records in order from 1. Scales to any file size."""
    numbered = number_rows(records, ["file_name"], "line_id", "position").filter(
        "position > 1"
    )
    return numbered.select(*records.columns, expr("position - 1 AS row_number_in_file"))


def build_text_schema(width: int = EXPORT_WIDTH) -> str:
    """Build a DDL schema of ``width`` string columns named ``field_1``, ``field_2`` and so on."""
    return ", ".join(f"field_{position} string" for position in range(1, width + 1))


def skip_malformed(records: DataFrame, width: int = EXPORT_WIDTH) -> DataFrame:
    """Parse valid data records into fields. Malformed records are skipped and never fail a load."""
    record = col("line_text")
    fields = when(
        is_valid_record(record, width),
        array(parse_fields(record, build_text_schema(width))),
    )
    # Using a generator ensures the fields are parsed only once, regardless of downstream filters.
    return spread(records, "file_name", "line_id").select(inline(fields))


def export_to_raw(
    records: DataFrame,
    positions: Sequence[int] = RAW_POSITIONS,
    width: int = EXPORT_WIDTH,
) -> DataFrame:
    """Map valid data records to the raw schema. Bad coordinates become null; the row is kept."""
    columns = []
    for name, position in zip(schemas.RAW_COLUMNS, positions, strict=True):
        field = col(f"field_{position}")
        is_coordinate = name in schemas.COORDINATE_COLUMNS
        columns.append((try_double(field) if is_coordinate else field).alias(name))
    return skip_malformed(records, width).select(*columns)


def read_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read records from all files in a folder, plain or gzipped, with any name."""
    return read_records(spark, folder, recursive=True)


def read_export(
    spark: SparkSession,
    folder: str,
    positions: Sequence[int] = RAW_POSITIONS,
    width: int = EXPORT_WIDTH,
) -> DataFrame:
    """Recursively read a folder's export files into the raw schema, scanning each file once."""
    return export_to_raw(
        read_export_records(spark, folder).filter("line_id > 0"), positions, width
    )


def corrupt_records(records: DataFrame, width: int = EXPORT_WIDTH) -> DataFrame:
    """Return the malformed records that a load skips, with their record number and reason."""
    record = col("line_text")
    # Valid records are only needed for numbering, so null out their text before that shuffle.
    pruned = spread(records, "file_name", "line_id").withColumn(
        "line_text", when(~is_valid_record(record, width), record)
    )
    corrupt = row_number_in_file(pruned).filter(record.isNotNull())
    num_fields = col("field_count")
    reason = case_when(
        [
            (record == "", "empty"),
            (num_fields.isNull(), "broken_quoting"),
            (num_fields < width, "too_few_fields"),
        ],
        "too_many_fields",
    )
    return corrupt.withColumn("field_count", field_count(record)).select(
        "file_name",
        col("row_number_in_file").alias("record_number"),
        reason.alias("reason"),
        "field_count",
        "line_text",
    )

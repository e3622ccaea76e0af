"""Queries on the bulk export and the chunk folder.

The data directory stores these files as tables of records. Queries that exercise file reading
first restore them to the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    substring_index,
    to_json,
    url_decode,
    url_encode,
    when,
)

from civitally.functions.json_values import json_field
from civitally.plans import csv_loads
from civitally.queries.sql_terms import EXPORT, csv_records
from civitally.sources import csv_chunks, csv_export, shards
from civitally.sources.dataset import read_table
from civitally.sources.record_files import write_records
from civitally.storage import tables
from civitally.storage.scratch import create_scratch_folder
from civitally.storage.warehouse import Warehouse

CHUNK_RUN_DATE = dt.date(2025, 6, 1)


def restore_export(spark: SparkSession, data_dir: str) -> str:
    """Write the export records to one gzipped CSV per file name and return the folder."""
    name = url_encode("file_name")
    name = when(name.endswith(".gz"), name).otherwise(concat(name, lit("~.gz")))
    return _restore_csv_files(
        read_table(spark, data_dir, "export_lines"), name, compress=True
    )


def restore_chunks(spark: SparkSession, data_dir: str) -> str:
    """Write the chunk records to one uncompressed file per file name and return the folder."""
    name = regexp_replace(url_encode("file_name"), r"^\.*$", "$0~")
    subfolder = when(col("file_name").contains("/"), "nested")
    return _restore_csv_files(
        read_table(spark, data_dir, "chunk_lines"), concat_ws("/", subfolder, name)
    )


def _restore_csv_files(records: DataFrame, name: Column, compress: bool = False) -> str:
    folder = f"{create_scratch_folder(records.sparkSession, 'restored').location}/files"
    write_records(records.withColumn("file_name", name), folder, compress)
    return folder


def _original_file_name(encoded_name: Column) -> Column:
    """Decode a restored file's original name, which may not be a valid file system name."""
    return url_decode(substring_index(encoded_name, "~", 1))


def historical_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the compressed export, skipping corrupt records, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    csv_loads.load_export(warehouse, restore_export(spark, data_dir))
    return warehouse.read(tables.RAW_REQUESTS)


HISTORICAL_CSV_LOAD_SQL = f"WITH {EXPORT} FROM export_raw"


def csv_positional_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 15 raw columns by position from each well-formed export record."""
    return csv_export.read_export(spark, restore_export(spark, data_dir))


CSV_POSITIONAL_LOAD_SQL = HISTORICAL_CSV_LOAD_SQL


def csv_skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 52 string fields of each well-formed export record."""
    records = csv_export.read_export_records(spark, restore_export(spark, data_dir))
    return csv_export.skip_malformed(records.filter("line_id > 0"))


CSV_SKIP_MALFORMED_SQL = f"""
    WITH {EXPORT}
    SELECT {", ".join(f"nullif(fields[{n}], '') AS field_{n}" for n in range(1, 53))}
    FROM export_records WHERE len(fields) = 52"""


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records rejected by the bulk load, with their position and reason."""
    warehouse = Warehouse.scratch(spark)
    csv_loads.quarantine_export(warehouse, read_table(spark, data_dir, "export_lines"))
    return warehouse.read(csv_loads.CORRUPT_RECORDS)


CSV_REJECT_QUARANTINE_SQL = f"""
    WITH {EXPORT}
    SELECT file_name, record_number,
        CASE WHEN line_text = '' THEN 'empty' WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) < 52 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
        len(fields)::INT AS field_count, line_text
    FROM export_records WHERE len(fields) IS DISTINCT FROM 52"""


def row_number_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row number of each export data record within its file."""
    records = read_table(spark, data_dir, "export_lines")
    return csv_export.row_number_in_file(records.select("file_name", "line_id"))


ROW_NUMBER_IN_FILE_SQL = f"""
    WITH {EXPORT}
    SELECT file_name, line_id, record_number AS row_number_in_file FROM export_records"""


def csv_export_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each export file into at most 40 shards with headers and read them back."""
    folder = create_scratch_folder(spark, "shards").location
    csv_loads.shard_export(read_table(spark, data_dir, "export_lines"), folder)
    return shards.read_shards(spark, folder)


CSV_EXPORT_SHARDING_SQL = f"""
    WITH {EXPORT},
    sized AS (
        SELECT *, ceil(count(*) OVER (PARTITION BY file_name) / 40)::BIGINT AS size
        FROM export_records)
    SELECT file_name, printf('part_%02d.csv', (record_number - 1) // size + 1) AS shard_name,
        (record_number - 1) % size + 1 AS row_in_shard, line_text
    FROM sized"""


def shard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the export and report the data record count, shard size and shard count per file."""
    folder = create_scratch_folder(spark, "shards").location
    return csv_loads.shard_export(read_table(spark, data_dir, "export_lines"), folder)


SHARD_CSV_SQL = """
    SELECT file_name, count(*) - 1 AS data_records, ceil(data_records / 40)::BIGINT AS shard_size,
        ceil(data_records / greatest(shard_size, 1))::BIGINT AS shards
    FROM export_lines GROUP BY file_name"""


def _payload_text(payload: Column) -> Column:
    # Spark serializes a map much faster than a Variant; only the extra fields are not a string.
    extra_fields = json_field(
        payload, f"$.{csv_chunks.EXTRA_FIELDS_KEY}", "array<string>"
    )
    map_json = when(extra_fields.isNull(), to_json(payload.cast("map<string,string>")))
    return map_json.otherwise(to_json(payload))


def _chunk_summary(payloads: DataFrame) -> DataFrame:
    payload = col("raw_payload")
    return payloads.withColumns(
        {
            "file_name": _original_file_name(col("file_name")),
            "raw_payload": _payload_text(payload),
            "unique_key_str": json_field(payload, "$['Unique Key']"),
            "status": json_field(payload, "$.Status"),
            "latitude_str": json_field(payload, "$.Latitude"),
        }
    )


def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files in the chunk folder, parsing each with its own header."""
    records = csv_chunks.read_chunk_records(spark, restore_chunks(spark, data_dir))
    return _chunk_summary(csv_chunks.build_chunk_payloads(records))


# Build a JSON object for each row of ``data`` from its ``fields`` and header ``names``.
_JSON_OBJECTS_CTES = """cells AS (
        SELECT file_name, row_number_in_file, i, names[i] AS name, to_json(fields[i]) AS value
        FROM (SELECT *, generate_subscripts(names, 1) AS i FROM data)
        UNION ALL
        SELECT file_name, row_number_in_file, len(fields), 'null', to_json(fields[len(names) + 1:])
        FROM data WHERE len(fields) > len(names)),
    objects AS (
        SELECT file_name, row_number_in_file, json_group_object(name, value) AS payload
        FROM (FROM cells
              QUALIFY i = max(i) OVER (PARTITION BY file_name, row_number_in_file, name))
        GROUP BY file_name, row_number_in_file)"""

CSV_DIRECTORY_SCAN_SQL = f"""
    WITH records AS (
        FROM ({csv_records("chunk_lines")})
        WHERE lower(file_name) LIKE '%.csv' AND file_name NOT LIKE '%/%' AND fields IS NOT NULL),
    data AS (
        SELECT file_name, r.fields, h.fields AS names,
            row_number() OVER (PARTITION BY file_name ORDER BY r.line_id) AS row_number_in_file
        FROM records r JOIN records h USING (file_name)
        WHERE h.record_number = 0 AND r.record_number > 0),
    {_JSON_OBJECTS_CTES}
    SELECT file_name, row_number_in_file, payload::VARCHAR AS raw_payload,
        payload ->> 'Unique Key' AS unique_key_str, payload ->> 'Status' AS status,
        payload ->> 'Latitude' AS latitude_str
    FROM objects"""


def csv_chunk_landing(
    spark: SparkSession, data_dir: str, run_date: dt.date = CHUNK_RUN_DATE
) -> DataFrame:
    """Ingest the chunk folder and return the landing table with three extracted payload fields."""
    warehouse = Warehouse.scratch(spark)
    csv_loads.land_chunks(warehouse, restore_chunks(spark, data_dir), run_date)
    return _chunk_summary(warehouse.read(tables.RAW_PAYLOADS))


CSV_CHUNK_LANDING_SQL = f"""
    SELECT DATE '{CHUNK_RUN_DATE}' AS load_date, * FROM ({CSV_DIRECTORY_SCAN_SQL})"""


def land_csv_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the chunk folder and report the number of rows landed per CSV file."""
    report = csv_loads.land_chunks(
        Warehouse.scratch(spark), restore_chunks(spark, data_dir)
    )
    return report.withColumn("file_name", _original_file_name(col("file_name")))


LAND_CSV_PAYLOADS_SQL = f"""
    SELECT file_name, count(row_number_in_file) AS rows_landed
    FROM (SELECT DISTINCT file_name FROM chunk_lines
          WHERE lower(file_name) LIKE '%.csv' AND file_name NOT LIKE '%/%')
    LEFT JOIN ({CSV_DIRECTORY_SCAN_SQL}) USING (file_name) GROUP BY file_name"""


def export_to_landing(
    spark: SparkSession, data_dir: str, run_date: dt.date = CHUNK_RUN_DATE
) -> DataFrame:
    """Split each export file into at most 40 shards, ingest them and return the landing table."""
    warehouse = Warehouse.scratch(spark)
    folder = create_scratch_folder(spark, "parts").location
    csv_loads.split_and_land(
        warehouse, restore_export(spark, data_dir), folder, run_date
    )
    payload = col("raw_payload")
    return warehouse.read(tables.RAW_PAYLOADS).select(
        "load_date",
        _original_file_name(shards.get_source_file_name(col("file_name"))).alias(
            "source_file"
        ),
        substring_index("file_name", "/", -1).alias("file_name"),
        "row_number_in_file",
        _payload_text(payload).alias("raw_payload"),
        json_field(payload, "$['Unique Key']").alias("unique_key_str"),
        json_field(payload, "$['Outcome Note']").alias("outcome_note"),
    )


EXPORT_TO_LANDING_SQL = f"""
    WITH records AS (
        SELECT *, ceil((count(*) OVER (PARTITION BY file_name) - 1) / 40)::BIGINT AS size
        FROM ({csv_records("export_lines")})),
    parts AS (
        SELECT [file_name, printf('part_%02d.csv', (r.record_number - 1) // r.size + 1)] AS part,
            r.line_id, r.fields, h.fields AS names
        FROM records r JOIN records h USING (file_name)
        WHERE h.record_number = 0 AND r.record_number > 0
            AND r.fields IS NOT NULL AND h.fields IS NOT NULL),
    data AS (
        SELECT part AS file_name, fields, names,
            row_number() OVER (PARTITION BY part ORDER BY line_id) AS row_number_in_file
        FROM parts),
    {_JSON_OBJECTS_CTES}
    SELECT DATE '{CHUNK_RUN_DATE}' AS load_date, file_name[1] AS source_file,
        file_name[2] AS file_name, row_number_in_file, payload::VARCHAR AS raw_payload,
        payload ->> 'Unique Key' AS unique_key_str, payload ->> 'Outcome Note' AS outcome_note
    FROM objects"""

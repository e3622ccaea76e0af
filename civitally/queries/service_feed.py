"""Queries on recorded JSON API responses and the landing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from civitally.functions.json_values import json_field
from civitally.operators.series import distinct_days
from civitally.plans import service_loads
from civitally.queries.sql_terms import RAW, SERVICE, number, service_columns
from civitally.sources import pages, payloads
from civitally.sources.dataset import read_table
from civitally.sources.service import RecordedService
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse

_FETCH_POSITION_COLUMNS = "fetch_id, page_offset, position, request_date"


def load_recorded_service(
    spark: SparkSession, data_dir: str
) -> tuple[RecordedService, list[dt.date]]:
    """Return the recorded service and all dates it has responses for."""
    api_pages = read_table(spark, data_dir, "api_pages")
    return RecordedService(api_pages), distinct_days(api_pages, "request_date")


def api_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and append every complete fetch to the raw table, then return the table."""
    warehouse = Warehouse.scratch(spark)
    service_loads.ingest_days(warehouse, *load_recorded_service(spark, data_dir))
    return warehouse.read(tables.RAW_REQUESTS)


API_DAILY_INGEST_SQL = f"WITH {SERVICE} SELECT {RAW} FROM ingested"


def ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return daily counts of inserted rows and failed fetches."""
    return service_loads.ingest_days(
        Warehouse.scratch(spark), *load_recorded_service(spark, data_dir)
    )


INGEST_DAY_SQL = f"""
    WITH {SERVICE},
    failures AS (
        SELECT request_date, count(DISTINCT fetch_id) FILTER (last_page IS NULL) AS failed_fetches
        FROM api_pages LEFT JOIN complete USING (fetch_id) GROUP BY request_date)
    SELECT request_date, count(position) AS rows_inserted, failed_fetches
    FROM failures LEFT JOIN ingested USING (request_date) GROUP BY ALL"""


def api_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records from each paginated fetch, excluding failed fetches."""
    records = pages.get_complete_fetch_records(read_table(spark, data_dir, "api_pages"))
    return records.withColumn("raw_payload", to_json("raw_payload"))


API_PAGED_SCAN_SQL = f"""
    WITH {SERVICE} SELECT {_FETCH_POSITION_COLUMNS}, payload::VARCHAR AS raw_payload FROM ingested"""


def api_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records from the first page of each fetch, capped at the page limit."""
    records = pages.get_first_page_records(read_table(spark, data_dir, "api_pages"))
    return records.withColumn("raw_payload", to_json("raw_payload"))


API_DAY_SCAN_SQL = f"""
    WITH {SERVICE}
    SELECT {_FETCH_POSITION_COLUMNS}, payload::VARCHAR AS raw_payload FROM payloads WHERE page_offset = 0"""


def flatten_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten records from valid pages to the raw schema, keeping their position in the fetch."""
    records = pages.explode_page_records(read_table(spark, data_dir, "api_pages"))
    return payloads.flatten_api_records(records)


FLATTEN_API_RECORDS_SQL = (
    f"WITH {SERVICE} SELECT {_FETCH_POSITION_COLUMNS}, {RAW} FROM service"
)


def resolve_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each API record's coordinates from top-level fields, falling back to its location."""
    records = pages.explode_page_records(read_table(spark, data_dir, "api_pages"))
    coordinates = payloads.resolve_coordinates(col("raw_payload"))
    return records.withColumns(coordinates).drop("raw_payload")


RESOLVE_COORDINATES_SQL = (
    f"WITH {SERVICE} SELECT {_FETCH_POSITION_COLUMNS}, latitude, longitude FROM service"
)


def api_payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid pages into the landing table and return it with each payload's key extracted."""
    warehouse = Warehouse.scratch(spark)
    service_loads.land_days(warehouse, *load_recorded_service(spark, data_dir))
    payload = col("raw_payload")
    return warehouse.read(tables.RAW_PAYLOADS).withColumns(
        {
            "raw_payload": to_json(payload),
            "unique_key_str": json_field(payload, "$.unique_key"),
        }
    )


API_PAYLOAD_LANDING_SQL = f"""
    WITH {SERVICE}
    SELECT request_date AS load_date, strftime(request_date, 'API_%Y%m%d.json') AS file_name,
        page_offset + position AS row_number_in_file, payload::VARCHAR AS raw_payload,
        unique_key_str
    FROM service"""


def land_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing table and return daily counts of landed rows and rejected pages."""
    return service_loads.land_days(
        Warehouse.scratch(spark), *load_recorded_service(spark, data_dir)
    )


LAND_JSON_PAYLOADS_SQL = f"""
    WITH {SERVICE}
    SELECT request_date, coalesce(sum(len(records)), 0)::BIGINT AS rows_landed,
        count(*) - count(records) AS rejected_pages
    FROM checked_pages GROUP BY request_date"""


def api_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each fetch for failed pages, duplicate keys, out-of-range dates and truncation risk."""
    warehouse = Warehouse.scratch(spark)
    service_loads.audit_service(warehouse, read_table(spark, data_dir, "api_pages"))
    return warehouse.read(service_loads.FETCH_AUDIT)


API_FETCH_AUDIT_SQL = f"""
    WITH {SERVICE},
    fetches AS (
        SELECT fetch_id, min(request_date) AS day, count(*) AS pages, count(records) AS good_pages,
            count(*) FILTER (page_offset = 0 AND len(records) >= page_limit) > 0 AS hits_cap,
            count(last_page) > 0 AS is_complete
        FROM checked_pages LEFT JOIN complete USING (fetch_id) GROUP BY fetch_id)
    SELECT fetch_id, day AS request_date, pages, good_pages, is_complete,
        count(position) AS records,
        count(unique_key_str) - count(DISTINCT unique_key_str) AS repeated_keys,
        count(*) FILTER (created_date <> day) AS outside_day,
        count(position) - count(created_date) AS undated, hits_cap
    FROM fetches LEFT JOIN service USING (fetch_id) GROUP BY ALL"""


def landed_payloads_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landing table's API and CSV records to the raw schema, with lineage columns."""
    raw_payloads = read_table(spark, data_dir, "raw_payloads")
    return service_loads.replay_landing(Warehouse.scratch(spark), raw_payloads)


# CSV chunk headers for the 13 raw string columns.
_CHUNK_HEADERS = (
    "Unique Key, Created Date, Closed Date, Agency, Agency Name, Complaint Type, Descriptor, "
    "Location Type, Incident Zip, Incident Address, Street Name, Status, Borough"
).split(", ")

LANDED_PAYLOADS_TO_RAW_SQL = f"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS payload
        FROM raw_payloads WHERE json_type(payload) = 'OBJECT')
    SELECT file_name, row_number_in_file, {service_columns("payload")}
    FROM objects WHERE starts_with(file_name, 'API_')
    UNION ALL
    SELECT file_name, row_number_in_file,
        {", ".join(f"nullif(payload ->> '{header}', '')" for header in _CHUNK_HEADERS)},
        {number("(payload ->> 'Latitude')")}, {number("(payload ->> 'Longitude')")}
    FROM objects WHERE NOT starts_with(file_name, 'API_')"""

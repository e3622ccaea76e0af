"""Explicit schemas for the feeds and core tables. Types are never inferred from data."""

DESCRIPTIVE_COLUMNS = (
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "status",
    "borough",
)
RAW_TEXT_COLUMNS = (
    "unique_key_str",
    "created_date_str",
    "closed_date_str",
    *DESCRIPTIVE_COLUMNS,
)
COORDINATE_COLUMNS = ("latitude", "longitude")
RAW_COLUMNS = (*RAW_TEXT_COLUMNS, *COORDINATE_COLUMNS)

RAW_REQUESTS = ", ".join(
    [f"{name} string" for name in RAW_TEXT_COLUMNS]
    + [f"{name} double" for name in COORDINATE_COLUMNS]
)
RAW_ARRIVALS = f"arrival_id bigint, arrived_at timestamp_ntz, {RAW_REQUESTS}"

# Text file contents: one row per CSV record, ordered within its file by line_id.
FILE_RECORDS = "line_id bigint, file_name string, line_text string"

SERVICE_PAGES = (
    "fetch_id bigint, page_offset bigint, page_limit int, request_date date, "
    "http_status int, body string"
)

_PAYLOAD_LINEAGE = "load_date date, file_name string, row_number_in_file bigint"
LANDED_PAYLOADS = f"{_PAYLOAD_LINEAGE}, raw_payload variant"
PAYLOAD_TEXTS = f"{_PAYLOAD_LINEAGE}, raw_payload string"

REQUESTS = (
    "unique_key bigint, created_at timestamp_ntz, closed_at timestamp_ntz, "
    "created_date date, closed_date date, agency string, agency_name string, "
    "complaint_type string, descriptor string, status string, borough string, "
    "incident_zip string, latitude double, longitude double, "
    "response_time_hours double, is_closed boolean"
)
DAILY_METRICS = (
    "metric_date date, borough string, complaint_type string, "
    "requests_count bigint, closed_count bigint, avg_response_hours double"
)
DAILY_TOTALS = "target_date date, total_requests bigint, dow_iso int, is_weekend boolean, month_num int"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string like those above."""
    return [column.split()[0] for column in schema.split(",")]

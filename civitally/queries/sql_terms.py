"""Shared DuckDB SQL fragments used by the reference SQL for each query.

They are written for clarity and independently of the Spark code, not for speed.
"""

from civitally.schemas import DESCRIPTIVE_COLUMNS, RAW_COLUMNS

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'

RAW = ", ".join(RAW_COLUMNS)
HAS_REAL_ZIP = "regexp_full_match(incident_zip, '[0-9]{5}') AND incident_zip <> '00000'"


def key(expr: str) -> str:
    """Return SQL that parses a string as a BIGINT request key, or NULL if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *{_NUMBER_PATTERN} *')
        THEN try_cast(round(try_cast(trim({expr}) AS DECIMAL(38, 15))) AS BIGINT) END"""


def number(expr: str) -> str:
    """Return SQL that parses a string as a DOUBLE coordinate, or NULL if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *({_NUMBER_PATTERN}|NaN|[+-]?Infinity) *')
        THEN try_cast(trim({expr}) AS DOUBLE) END"""


def parse_us_timestamp(expr: str) -> str:
    """Return SQL that parses a US-format timestamp string, or NULL if invalid."""
    pattern = r"\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:\d\d [AaPp][Mm]"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN try_strptime(upper({expr}), '%m/%d/%Y %I:%M:%S %p') END"""


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO timestamp, ignoring fractional seconds and the UTC offset."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    local_time_pattern = r"^.{10}(.\d\d:\d\d(:\d\d)?)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN try_cast(regexp_extract({expr}, '{local_time_pattern}') AS TIMESTAMP) END"""


def iso_as_us_text(expr: str) -> str:
    """Return SQL that converts an ISO timestamp string to the raw table's US format."""
    return (
        f"coalesce(strftime({parse_iso_timestamp(expr)}, '%m/%d/%Y %I:%M:%S %p'), '')"
    )


def map_label(borough: str) -> str:
    """Return SQL for the map location label of a normalized borough."""
    return f"""CASE WHEN {borough} = 'ISLAND' THEN 'Staten Island, New York City, USA'
        WHEN {borough} IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS')
        THEN {borough}[1] || lower({borough}[2:]) || ', New York City, USA' ELSE {borough} END"""


def mean_hours(seconds: str) -> str:
    """Return SQL for the mean in hours. Summing integer seconds is exact and order-independent."""
    return f"sum({seconds})::DOUBLE / nullif(count({seconds}), 0) / 3600"


def typed(raw_table: str) -> str:
    """Return a query that adds all parsed and derived columns to a raw table."""
    return f"""SELECT *,
        {key("unique_key_str")} AS unique_key,
        {parse_us_timestamp("created_date_str")} AS created_at,
        {parse_us_timestamp("closed_date_str")} AS closed_at,
        created_at::DATE AS created_date,
        closed_at::DATE AS closed_date,
        date_trunc('month', created_at)::DATE AS month,
        date_diff('second', created_at, closed_at) AS seconds,
        seconds / 3600 AS hours,
        closed_at IS NOT NULL AS closed_by_time,
        coalesce(status = 'Closed', false) AS closed_by_status,
        nullif(split_part(borough, ' ', -1), '') AS clean_borough,
        nullif(trim(regexp_replace(upper(incident_address), ' +', ' ', 'g'), ' '), '') AS address,
        coalesce(latitude BETWEEN 40 AND 41 AND longitude BETWEEN -75 AND -73, false) AS located
        FROM {raw_table}"""


def typed_table(source_table: str, is_closed: str) -> str:
    """Return a query that projects parsed rows onto the typed table's schema."""
    return f"""SELECT unique_key, created_at, closed_at, created_date, closed_date, agency,
        agency_name, complaint_type, descriptor, status, borough, incident_zip, latitude, longitude,
        hours AS response_time_hours, {is_closed} AS is_closed FROM {source_table}"""


def metrics_mart(requests_sql: str) -> str:
    """Return the metrics mart aggregation over a query with the typed table's schema."""
    return f"""SELECT created_date AS metric_date,
        nullif(split_part(r.borough, ' ', -1), '') AS borough, complaint_type,
        count(*) AS requests_count, count(*) FILTER (is_closed) AS closed_count,
        {mean_hours("date_diff('second', created_at, closed_at)")} AS avg_response_hours
        FROM ({requests_sql}) r WHERE created_date IS NOT NULL GROUP BY 1, 2, 3"""


def with_day_total(metrics_sql: str) -> str:
    """Return a query that adds each date's total request count to a metrics mart."""
    return f"""SELECT *, (sum(requests_count) OVER (PARTITION BY metric_date))::BIGINT AS day_total
        FROM ({metrics_sql})"""


def totals_mart(requests_sql: str) -> str:
    """Return the daily totals aggregation over a query with a ``created_date`` column."""
    return f"""SELECT created_date AS target_date, count(*) AS total_requests,
        isodow(created_date)::INT AS dow_iso, isodow(created_date) >= 6 AS is_weekend,
        month(created_date)::INT AS month_num
        FROM ({requests_sql}) WHERE created_date IS NOT NULL GROUP BY created_date"""


def csv_records(lines_table: str) -> str:
    """Return SQL adding a 0-based ``record_number`` and ``fields`` (NULL if empty or malformed)."""
    return f"""SELECT *,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS record_number,
        CASE WHEN line_text <> '' AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
        THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
              FOR f IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)] END AS fields
        FROM {lines_table}"""


def service_columns(payload: str) -> str:
    """Return a select list that extracts the raw columns from a service record's JSON payload."""

    def extract_coordinate(name: str) -> str:
        is_flat = f"json_exists({payload}, '$.latitude') AND json_exists({payload}, '$.longitude')"
        return number(
            f"if({is_flat}, {payload} ->> '$.{name}', {payload} ->> '$.location.{name}')"
        )

    return f"""{payload} ->> '$.unique_key' AS unique_key_str,
        {iso_as_us_text(f"({payload} ->> '$.created_date')")} AS created_date_str,
        {iso_as_us_text(f"({payload} ->> '$.closed_date')")} AS closed_date_str,
        {", ".join(f"{payload} ->> '$.{name}' AS {name}" for name in DESCRIPTIVE_COLUMNS)},
        {extract_coordinate("latitude")} AS latitude, {extract_coordinate("longitude")} AS longitude"""


HISTORY = f"""history AS ({typed("raw_requests")}),
    dated AS (FROM history WHERE created_at IS NOT NULL),
    span AS (SELECT min(created_date) AS first_day, max(created_date) AS last_day FROM dated),
    calendar AS (
        SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM span)"""

BACKFILLED = typed_table("history", "closed_by_time")

ARRIVALS = f"""arrivals AS (
        SELECT *, row_number() OVER (ORDER BY arrived_at, arrival_id) AS turn
        FROM ({typed("raw_arrivals")})),
    keyed AS (FROM arrivals WHERE unique_key IS NOT NULL)"""

EXPORT = f"""export_records AS (FROM ({csv_records("export_lines")}) WHERE record_number > 0),
    export_raw AS (
        SELECT {", ".join(f"nullif(fields[{n + 1}], '') AS {RAW_COLUMNS[n]}" for n in range(11))},
            nullif(fields[19], '') AS status, nullif(fields[24], '') AS borough,
            {number("fields[51]")} AS latitude, {number("fields[52]")} AS longitude
        FROM export_records WHERE len(fields) = 52),
    export AS ({typed("export_raw")})"""

SERVICE = f"""answers AS (
        SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS answer
        FROM api_pages),
    checked_pages AS (
        SELECT fetch_id, page_offset, page_limit, request_date,
            row_number() OVER (PARTITION BY fetch_id ORDER BY page_offset) - 1 AS page,
            CASE WHEN json_type(answer) = 'ARRAY'
                AND len([t FOR t IN json_type(answer, '$[*]') IF t <> 'OBJECT']) = 0
            THEN json_extract(answer, '$[*]') END AS records
        FROM answers),
    ends AS (
        SELECT fetch_id, min(page) AS last_page FROM checked_pages
        WHERE len(records) < page_limit GROUP BY fetch_id),
    complete AS (
        SELECT fetch_id, last_page FROM ends JOIN checked_pages USING (fetch_id)
        WHERE page <= last_page GROUP BY ALL
        HAVING bool_and(records IS NOT NULL AND page_offset = page * page_limit)),
    payloads AS (
        SELECT * EXCLUDE (records), unnest(records) AS payload,
            generate_subscripts(records, 1)::INT AS position
        FROM checked_pages),
    service AS ({typed(f"(SELECT *, {service_columns('payload')} FROM payloads)")}),
    ingested AS (FROM service JOIN complete USING (fetch_id) WHERE page <= last_page)"""

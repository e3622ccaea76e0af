"""Data quality reports for the raw history and the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import quality
from civitally.queries.sql_terms import ARRIVALS, HAS_REAL_ZIP, HISTORY
from civitally.sources.dataset import read_requests, read_table


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per agency with each data quality issue that type casting would hide."""
    return quality.raw_quality_report(read_requests(spark, data_dir))


RAW_QUALITY_REPORT_SQL = f"""
    WITH {HISTORY}
    SELECT agency, count(*) AS total_rows,
        count(*) FILTER (unique_key IS NULL) AS bad_key,
        count(*) FILTER (key_rows > 1) AS repeated_key,
        count(*) FILTER (created_at IS NULL) AS bad_created,
        count(*) FILTER (closed_date_str <> '' AND closed_at IS NULL) AS bad_closed,
        count(*) FILTER (hours < 0) AS negative_hours,
        count(*) FILTER (clean_borough IS NULL OR clean_borough = 'Unspecified') AS no_borough,
        count(*) FILTER (regexp_full_match(incident_zip, '[0-9]{{5}}') IS NOT TRUE) AS bad_zip,
        count(*) FILTER (NOT located) AS unlocated
    FROM (SELECT *, count(unique_key) OVER (PARTITION BY unique_key) AS key_rows FROM history)
    GROUP BY agency"""


def closed_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the closed timestamp and the status, per month and agency."""
    return quality.closed_rule_disagreement(read_requests(spark, data_dir))


CLOSED_RULE_DISAGREEMENT_SQL = f"""
    WITH {HISTORY}
    SELECT month, agency,
        count(*) FILTER (closed_by_time AND closed_by_status) AS closed_by_both,
        count(*) FILTER (closed_by_time AND NOT closed_by_status) AS time_only,
        count(*) FILTER (NOT closed_by_time AND closed_by_status) AS status_only,
        count(*) FILTER (NOT closed_by_time AND NOT closed_by_status) AS closed_by_neither,
        (time_only + status_only) / count(*) AS disagreement_share
    FROM dated GROUP BY month, agency"""


def complaint_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a complaint type to its canonical (most frequent) spelling."""
    return quality.complaint_type_spellings(read_table(spark, data_dir, "raw_requests"))


COMPLAINT_TYPE_SPELLINGS_SQL = r"""
    WITH spellings AS (
        SELECT complaint_type, count(*) AS requests_count,
            trim(regexp_replace(
                lower(nfc_normalize(complaint_type)), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS folded
        FROM raw_requests WHERE complaint_type IS NOT NULL GROUP BY complaint_type)
    SELECT complaint_type,
        first(complaint_type)
            OVER (PARTITION BY folded ORDER BY requests_count DESC, complaint_type)
            AS canonical_type,
        requests_count, (sum(requests_count) OVER (PARTITION BY folded))::BIGINT AS type_requests
    FROM spellings"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no requests in each borough, which suggest missed loads."""
    return quality.series_gaps(read_requests(spark, data_dir))


SERIES_GAPS_SQL = f"""
    WITH {HISTORY},
    posts AS (
        SELECT DISTINCT clean_borough, unnest([created_date, first_day - 1, last_day + 1]) AS day
        FROM dated, span),
    gaps AS (
        SELECT clean_borough AS borough, day + 1 AS gap_start,
            lead(day) OVER (PARTITION BY clean_borough ORDER BY day) - 1 AS gap_end
        FROM posts QUALIFY gap_end >= gap_start),
    silent AS (SELECT day FROM calendar EXCEPT SELECT created_date FROM dated)
    SELECT borough, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
        count(day)::INT AS citywide_days
    FROM gaps LEFT JOIN silent ON day BETWEEN gap_start AND gap_end GROUP BY ALL"""


def borough_repair_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests without a valid borough, with one imputed from their ZIP code."""
    return quality.borough_repair_by_zip(read_table(spark, data_dir, "raw_requests"))


BOROUGH_REPAIR_BY_ZIP_SQL = f"""
    WITH {HISTORY},
    marked AS (
        SELECT *, coalesce(
            clean_borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'ISLAND'), false
        ) AS mapped
        FROM history),
    winners AS (
        SELECT incident_zip, clean_borough AS repaired_borough,
            count(*) / sum(count(*)) OVER (PARTITION BY incident_zip) AS vote_share
        FROM marked
        WHERE mapped AND {HAS_REAL_ZIP}
        GROUP BY incident_zip, clean_borough
        QUALIFY row_number() OVER (
            PARTITION BY incident_zip ORDER BY count(*) DESC, clean_borough) = 1)
    SELECT unique_key_str, incident_zip, borough, repaired_borough, vote_share
    FROM marked LEFT JOIN winners USING (incident_zip) WHERE NOT mapped"""


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests without valid coordinates, imputed by lat/lon swap, address or ZIP code."""
    return quality.coordinate_repair(read_table(spark, data_dir, "raw_requests"))


COORDINATE_REPAIR_SQL = f"""
    WITH {HISTORY},
    doors AS (
        SELECT address, incident_zip, [latitude, longitude] AS door FROM history WHERE located
        GROUP BY address, incident_zip, door
        QUALIFY row_number() OVER (
            PARTITION BY address, incident_zip ORDER BY count(*) DESC, door) = 1),
    areas AS (
        SELECT incident_zip, [avg(latitude), avg(longitude)] AS area FROM history
        WHERE located AND {HAS_REAL_ZIP} GROUP BY incident_zip),
    offers AS (
        SELECT *, CASE WHEN longitude BETWEEN 40 AND 41 AND latitude BETWEEN -75 AND -73
            THEN [longitude, latitude] END AS swap
        FROM history LEFT JOIN doors USING (address, incident_zip)
        LEFT JOIN areas USING (incident_zip) WHERE NOT located)
    SELECT unique_key_str, incident_address, incident_zip,
        CASE WHEN swap IS NOT NULL THEN 'swapped' WHEN door IS NOT NULL THEN 'address'
            WHEN area IS NOT NULL THEN 'postal_code' END AS method,
        coalesce(swap, door, area)[1] AS repaired_latitude,
        coalesce(swap, door, area)[2] AS repaired_longitude
    FROM offers"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly arrivals' distribution drift against the history.

    Compares agency, complaint type, location type and borough.
    """
    arrivals = read_table(spark, data_dir, "raw_arrivals")
    return quality.delivery_drift(arrivals, read_table(spark, data_dir, "raw_requests"))


_DRIFT_UNPIVOT_EXPRS = """unnest(['agency', 'complaint_type', 'location_type', 'borough']) AS column_name,
    unnest([agency, complaint_type, location_type, clean_borough]) AS value"""

DELIVERY_DRIFT_SQL = f"""
    WITH {HISTORY}, {ARRIVALS},
    usual AS (
        SELECT column_name, value, count(*) / (SELECT count(*) FROM history) AS share
        FROM (SELECT {_DRIFT_UNPIVOT_EXPRS} FROM history) GROUP BY column_name, value),
    weeks AS (
        SELECT week_start, column_name, value, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY week_start, column_name) AS share
        FROM (SELECT date_trunc('week', arrived_at)::DATE AS week_start, {_DRIFT_UNPIVOT_EXPRS}
              FROM arrivals)
        GROUP BY week_start, column_name, value)
    SELECT week_start, w.column_name, sum(n)::BIGINT AS arrived_rows,
        1 - sum(least(w.share, coalesce(u.share, 0))) AS distance,
        count(*) - count(u.share) AS new_values,
        first(w.value ORDER BY w.share - coalesce(u.share, 0) DESC, w.value NULLS FIRST)
            AS most_risen_value
    FROM weeks w LEFT JOIN usual u
        ON u.column_name = w.column_name AND u.value IS NOT DISTINCT FROM w.value
    GROUP BY week_start, w.column_name"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys in landed payloads with their types and first and last load dates."""
    return quality.payload_schema_drift(read_table(spark, data_dir, "raw_payloads"))


PAYLOAD_SCHEMA_DRIFT_SQL = """
    WITH objects AS (
        SELECT row_number() OVER () AS id, load_date,
            if(starts_with(file_name, 'API_'), 'api', 'csv') AS source,
            CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS payload
        FROM raw_payloads WHERE json_type(payload) = 'OBJECT'),
    outer_keys AS (
        SELECT o.id, load_date, source, e.key AS path, e.type, e.value
        FROM objects o, json_each(payload) e),
    paths AS (
        SELECT id, load_date, source, path, type FROM outer_keys
        UNION ALL
        SELECT o.id, load_date, source, o.path || '.' || e.key, e.type
        FROM outer_keys o, json_each(o.value) e WHERE o.type = 'OBJECT')
    SELECT source, path,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
        count(DISTINCT id) AS payloads, payloads / any_value(total) AS share,
        min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM paths JOIN (SELECT source, count(*) AS total FROM objects GROUP BY source) USING (source)
    GROUP BY 1, 2, 3"""


def landing_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed files for duplicate or partial loads and report each resume position."""
    return quality.landing_replay_audit(read_table(spark, data_dir, "raw_payloads"))


LANDING_REPLAY_AUDIT_SQL = """
    WITH taken AS (
        SELECT load_date, file_name, row_number_in_file AS position, count(*) AS copies,
            count(DISTINCT raw_payload) AS versions
        FROM raw_payloads GROUP BY ALL),
    ranked AS (
        SELECT *, count(*) FILTER (position >= 1)
            OVER (PARTITION BY load_date, file_name ORDER BY position) AS rank
        FROM taken)
    SELECT load_date, file_name, sum(copies)::BIGINT AS landed_rows, count(*) AS positions,
        sum(copies - versions)::BIGINT AS replayed_rows,
        count(*) FILTER (versions > 1) AS conflicting_positions, max(position) AS last_position,
        count(*) FILTER (position >= 1 AND position = rank) + 1 AS resume_at
    FROM ranked GROUP BY load_date, file_name"""

"""Queries that apply each column function to a full table and return its input and output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, to_json

from civitally.functions import json_values, numbers, text, times
from civitally.operators.marts import daily_totals
from civitally.queries.sql_terms import EXPORT, HISTORY, SERVICE, number
from civitally.sources.csv_export import data_records, skip_malformed
from civitally.sources.dataset import read_requests, read_table
from civitally.sources.pages import explode_page_records

RUN_TIME = dt.datetime(2025, 1, 1, 3)


def try_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each key string in the history as a numeric key."""
    source = col("unique_key_str")
    raw = read_table(spark, data_dir, "raw_requests")
    return raw.select(source, numbers.try_number(source).alias("unique_key"))


TRY_NUMBER_SQL = f"WITH {HISTORY} SELECT unique_key_str, unique_key FROM history"


def try_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each latitude string in the export as a double."""
    source = col("field_51")
    fields = skip_malformed(data_records(read_table(spark, data_dir, "export_lines")))
    return fields.select(
        source.alias("latitude_str"), numbers.try_double(source).alias("latitude")
    )


TRY_DOUBLE_SQL = f"""
    WITH {EXPORT}
    SELECT nullif(fields[51], '') AS latitude_str, {number("fields[51]")} AS latitude
    FROM export_records WHERE len(fields) = 52"""


def try_us_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each created date string in the history as a wall-clock timestamp."""
    source = col("created_date_str")
    raw = read_table(spark, data_dir, "raw_requests")
    return raw.select(source, times.try_us_timestamp(source).alias("created_at"))


TRY_US_TIMESTAMP_SQL = (
    f"WITH {HISTORY} SELECT created_date_str, created_at FROM history"
)


def try_us_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each closed date string in the history as a date."""
    source = col("closed_date_str")
    raw = read_table(spark, data_dir, "raw_requests")
    return raw.select(source, times.try_us_date(source).alias("closed_date"))


TRY_US_DATE_SQL = f"WITH {HISTORY} SELECT closed_date_str, closed_date FROM history"


def iso_to_us_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each API record's ISO creation timestamp to the raw table's US format."""
    iso_text = json_values.json_field(col("raw_payload"), "$.created_date")
    return explode_page_records(read_table(spark, data_dir, "api_pages")).select(
        iso_text.alias("iso_text"),
        times.iso_to_us_text(iso_text).alias("created_date_str"),
    )


ISO_TO_US_TEXT_SQL = f"""
    WITH {SERVICE} SELECT payload ->> 'created_date' AS iso_text, created_date_str FROM service"""


def seconds_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's signed duration in seconds from creation to closure."""
    seconds = times.seconds_between(col("created_at"), col("closed_at"))
    requests = read_requests(spark, data_dir)
    return requests.select("created_at", "closed_at", seconds.alias("seconds"))


SECONDS_BETWEEN_SQL = (
    f"WITH {HISTORY} SELECT created_at, closed_at, seconds FROM history"
)


def add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's creation date and the date of the nightly run that loads it."""
    next_day = times.add_days(col("created_date"), 1)
    return read_requests(spark, data_dir).select(
        "created_date", next_day.alias("run_date")
    )


ADD_DAYS_SQL = (
    f"WITH {HISTORY} SELECT created_date, created_date + 1 AS run_date FROM history"
)


def run_clock(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = RUN_TIME
) -> DataFrame:
    """Compute each request's age in seconds as of the run timestamp."""
    run_at = times.run_timestamp(as_of)
    age = times.seconds_between(col("created_at"), run_at)
    requests = read_requests(spark, data_dir)
    return requests.select(
        "created_at", run_at.alias("run_at"), age.alias("age_seconds")
    )


RUN_CLOCK_SQL = f"""
    WITH {HISTORY}
    SELECT created_at, TIMESTAMP '{RUN_TIME}' AS run_at,
        date_diff('second', created_at, run_at) AS age_seconds
    FROM history"""


def iso_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's creation date and ISO weekday (Monday = 1, Sunday = 7)."""
    weekday = times.iso_weekday(col("created_date"))
    return read_requests(spark, data_dir).select(
        "created_date", weekday.alias("dow_iso")
    )


ISO_WEEKDAY_SQL = f"""
    WITH {HISTORY} SELECT created_date, isodow(created_date)::INT AS dow_iso FROM history"""


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's creation date and month number."""
    month = times.month_number(col("created_date"))
    return read_requests(spark, data_dir).select(
        "created_date", month.alias("month_num")
    )


MONTH_NUMBER_SQL = f"""
    WITH {HISTORY} SELECT created_date, month(created_date)::INT AS month_num FROM history"""


def last_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw borough and the normalized value used by the marts."""
    clean_borough = text.last_token(col("borough"))
    return read_requests(spark, data_dir).select(
        "borough", clean_borough.alias("clean_borough")
    )


LAST_TOKEN_SQL = f"WITH {HISTORY} SELECT borough, clean_borough FROM history"


def series_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the daily totals to model input types and cast the timestamp back to a date."""
    target_ts = times.midnight(col("target_date"))
    return daily_totals(read_requests(spark, data_dir)).select(
        target_ts.alias("target_ts"),
        target_ts.cast("date").alias("target_date"),
        col("total_requests").cast("double"),
    )


SERIES_CASTS_SQL = f"""
    WITH {HISTORY}
    SELECT created_date::TIMESTAMP AS target_ts, created_date AS target_date,
        count(*)::DOUBLE AS total_requests
    FROM dated GROUP BY created_date"""


def error_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily errors of a seasonal naive forecast (the same weekday's previous total)."""
    forecast = lag("total_requests").over(
        Window.partitionBy("dow_iso").orderBy("target_date")
    )
    terms = numbers.error_terms(forecast, col("total_requests"))
    return daily_totals(read_requests(spark, data_dir)).select(
        "target_date",
        *[term.alias(f"{name}_error") for name, term in terms._asdict().items()],
    )


ERROR_TERMS_SQL = f"""
    WITH {HISTORY},
    totals AS (SELECT created_date AS target_date, count(*)::DOUBLE AS n FROM dated GROUP BY 1)
    SELECT target_date,
        abs(n - lag(n) OVER (PARTITION BY isodow(target_date) ORDER BY target_date))
            AS absolute_error,
        absolute_error * absolute_error AS squared_error, 100 * absolute_error / n AS percent_error
    FROM totals"""


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's state from its created and closed timestamps."""
    state = text.case_when(
        [
            (col("created_at").isNull(), "undated"),
            (col("closed_at").isNull(), "open"),
            (col("closed_at") < col("created_at"), "closed_before_filing"),
        ],
        "closed",
    )
    return read_requests(spark, data_dir).select("unique_key", state.alias("state"))


CASE_WHEN_SQL = f"""
    WITH {HISTORY}
    SELECT unique_key,
        CASE WHEN created_at IS NULL THEN 'undated' WHEN closed_at IS NULL THEN 'open'
        WHEN seconds < 0 THEN 'closed_before_filing' ELSE 'closed' END AS state
    FROM history"""


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and re-serialize each payload in the landing table; invalid JSON becomes null."""
    parsed = json_values.parse_payload(col("raw_payload"))
    return read_table(spark, data_dir, "raw_payloads").withColumn(
        "raw_payload", to_json(parsed)
    )


PARSE_PAYLOAD_SQL = """
    SELECT * REPLACE (CASE WHEN json_valid(raw_payload) THEN raw_payload END AS raw_payload)
    FROM raw_payloads"""


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize four columns of each raw row to a JSON object, preserving null fields."""
    payload = json_values.row_to_json(
        "unique_key_str", "closed_date_str", "descriptor", "borough"
    )
    return read_table(spark, data_dir, "raw_requests").select(
        payload.alias("raw_payload")
    )


ROW_TO_JSON_SQL = """
    SELECT to_json(struct_pack(unique_key_str, closed_date_str, descriptor, borough))::VARCHAR
        AS raw_payload
    FROM raw_requests"""


def json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract top-level and nested fields from API records and check field presence and type."""
    payload = col("raw_payload")
    location = json_values.json_field(payload, "$.location", "variant")
    return explode_page_records(read_table(spark, data_dir, "api_pages")).select(
        json_values.json_field(payload, "$.unique_key").alias("unique_key_str"),
        json_values.json_field(payload, "$.location.latitude").alias("nested_latitude"),
        json_values.has_field(payload, "$.latitude").alias("has_flat_latitude"),
        json_values.is_object(location).alias("has_location_object"),
    )


JSON_FIELD_SQL = f"""
    WITH {SERVICE}
    SELECT unique_key_str, payload ->> '$.location.latitude' AS nested_latitude,
        json_exists(payload, '$.latitude') AS has_flat_latitude,
        coalesce(json_type(payload, '$.location') = 'OBJECT', false) AS has_location_object
    FROM service"""


def format_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API page with the file name used for its records in the landing table."""
    file_name = text.service_file_name(col("request_date"))
    pages = read_table(spark, data_dir, "api_pages")
    return pages.select("fetch_id", "page_offset", file_name.alias("file_name"))


FORMAT_LABEL_SQL = """
    SELECT fetch_id, page_offset, strftime(request_date, 'API_%Y%m%d.json') AS file_name
    FROM api_pages"""

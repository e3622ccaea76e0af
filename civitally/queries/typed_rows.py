"""Queries for the individual casting, filtering and validation steps on the request history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import joins, marts, requests
from civitally.queries.sql_terms import (
    ARRIVALS,
    BACKFILLED,
    HISTORY,
    totals_mart,
    typed_table,
)
from civitally.queries.warehouse_runs import HANDOVER_DAY
from civitally.sources.dataset import read_arrivals, read_requests, read_table


def type_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw history to the typed table's schema without storing it."""
    return requests.type_requests(read_table(spark, data_dir, "raw_requests"))


TYPE_REQUESTS_SQL = f"WITH {HISTORY} {BACKFILLED}"


def response_time_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's hours from creation to closure, which may be negative."""
    return read_requests(spark, data_dir).select("unique_key", "response_time_hours")


RESPONSE_TIME_HOURS_SQL = f"""
    WITH {HISTORY} SELECT unique_key, hours AS response_time_hours FROM history"""


def closed_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``is_closed`` for each historical request, using the backfill's timestamp rule."""
    return read_requests(spark, data_dir).select(
        "unique_key", "closed_date_str", "is_closed"
    )


CLOSED_BY_TIMESTAMP_SQL = f"""
    WITH {HISTORY} SELECT unique_key, closed_date_str, closed_by_time AS is_closed FROM history"""


def closed_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``is_closed`` for each arrival, using the daily load's status rule."""
    return read_arrivals(spark, data_dir).select("arrival_id", "status", "is_closed")


CLOSED_BY_STATUS_SQL = f"""
    WITH {ARRIVALS} SELECT arrival_id, status, closed_by_status AS is_closed FROM arrivals"""


def filter_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed requests with a non-null creation date."""
    return requests.filter_dated(type_requests(spark, data_dir))


FILTER_DATED_SQL = f"{TYPE_REQUESTS_SQL} WHERE created_date IS NOT NULL"


def filter_day(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Return the typed requests created on ``day``."""
    return requests.filter_day(type_requests(spark, data_dir), "created_date", day)


FILTER_DAY_SQL = f"{TYPE_REQUESTS_SQL} WHERE created_date = DATE '{HANDOVER_DAY}'"


def filter_day_window(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Return the typed requests closed in the half-open interval ``[day, day + 1 day)``."""
    return requests.filter_day_window(type_requests(spark, data_dir), "closed_at", day)


FILTER_DAY_WINDOW_SQL = f"{TYPE_REQUESTS_SQL} WHERE closed_date = DATE '{HANDOVER_DAY}'"


def anti_join_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals whose key is not in the history, including null keys and duplicates."""
    arrivals_df = requests.type_requests(
        read_table(spark, data_dir, "raw_arrivals"), requests.ClosedRule.STATUS
    )
    return joins.anti_join_new_keys(arrivals_df, read_requests(spark, data_dir))


ANTI_JOIN_NEW_KEYS_SQL = f"""
    WITH {HISTORY}, {ARRIVALS}
    {typed_table("arrivals", "closed_by_status")} ANTI JOIN history USING (unique_key)"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw history."""
    return marts.row_count(read_table(spark, data_dir, "raw_requests"))


ROW_COUNT_SQL = "SELECT count(*) AS rows_cnt FROM raw_requests"


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's earliest and latest creation dates and its row count."""
    return marts.date_coverage(read_requests(spark, data_dir))


DATE_COVERAGE_SQL = f"""
    WITH {HISTORY}
    SELECT min(created_date) AS min_created_date, max(created_date) AS max_created_date,
        count(*) AS rows_cnt
    FROM history"""


def latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently created requests, for spot-checking a load."""
    preview_df = read_requests(spark, data_dir).select(
        "unique_key",
        "created_at",
        "closed_at",
        "agency",
        "complaint_type",
        "status",
        "borough",
    )
    return marts.latest_rows(preview_df, "created_at", 100)


LATEST_REQUESTS_SQL = f"""
    WITH {HISTORY}
    SELECT (row_number() OVER (ORDER BY created_at DESC, unique_key, closed_at, agency,
            complaint_type, status, borough))::INT AS row_position,
        unique_key, created_at, closed_at, agency, complaint_type, status, borough
    FROM history QUALIFY row_position <= 100"""


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest daily totals, for spot-checking the end of the training series."""
    return marts.latest_rows(
        marts.daily_totals(read_requests(spark, data_dir)), "target_date", 10
    )


LATEST_ROWS_SQL = f"""
    WITH {HISTORY}
    SELECT (row_number() OVER (ORDER BY target_date DESC))::INT AS row_position, *
    FROM ({totals_mart("FROM history")}) QUALIFY row_position <= 10"""

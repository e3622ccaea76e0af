"""Data marts and dashboard datasets, computed directly from the request history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import marts
from civitally.operators.requests import filter_dated
from civitally.queries.sql_terms import (
    BACKFILLED,
    HISTORY,
    map_label,
    mean_hours,
    metrics_mart,
    totals_mart,
)
from civitally.sources.dataset import read_requests


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, closures and mean response time by day, borough and complaint type."""
    return marts.daily_metrics(read_requests(spark, data_dir))


DAILY_METRICS_SQL = f"WITH {HISTORY} {metrics_mart(BACKFILLED)}"


def borough_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics with a borough label for geocoding."""
    return marts.borough_location(daily_metrics(spark, data_dir))


BOROUGH_LOCATION_SQL = f"""
    SELECT *, {map_label("borough")} AS borough_location FROM ({DAILY_METRICS_SQL})"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct boroughs and their labels from the daily metrics, sorted."""
    return marts.distinct_values(
        borough_location(spark, data_dir), ["borough", "borough_location"]
    )


DISTINCT_VALUES_SQL = (
    f"SELECT DISTINCT borough, borough_location FROM ({BOROUGH_LOCATION_SQL})"
)


def borough_map_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's request count and label for the dashboard map."""
    return marts.borough_map_totals(
        marts.to_metric_rows(read_requests(spark, data_dir))
    )


BOROUGH_MAP_TOTALS_SQL = f"""
    WITH {HISTORY}
    SELECT clean_borough AS borough, {map_label("clean_borough")} AS borough_location,
        count(*) AS requests_count
    FROM dated GROUP BY clean_borough"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request and closure counts for the line chart, oldest first."""
    return marts.daily_trend(marts.to_metric_rows(read_requests(spark, data_dir)))


DAILY_TREND_SQL = f"""
    WITH {HISTORY}
    SELECT created_date AS metric_date, count(*) AS requests_count, count(closed_at) AS closed_count
    FROM dated GROUP BY 1 ORDER BY 1"""


def closed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed requests per agency."""
    return read_requests(spark, data_dir).groupBy("agency").agg(marts.closed_count())


CLOSED_COUNT_SQL = f"""
    WITH {HISTORY} SELECT agency, count(closed_at) AS closed_count FROM history GROUP BY agency"""


def avg_response_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response time in hours per agency."""
    return (
        read_requests(spark, data_dir).groupBy("agency").agg(marts.avg_response_hours())
    )


AVG_RESPONSE_HOURS_SQL = f"""
    WITH {HISTORY}
    SELECT agency, {mean_hours("seconds")} AS avg_response_hours FROM history GROUP BY agency"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekday, weekend flag and month for each request with a creation date."""
    requests = filter_dated(read_requests(spark, data_dir)).select(
        "unique_key", "created_date"
    )
    return marts.calendar_features(requests, "created_date")


CALENDAR_FEATURES_SQL = f"""
    WITH {HISTORY}
    SELECT unique_key, created_date, isodow(created_date)::INT AS dow_iso,
        dow_iso IN (6, 7) AS is_weekend, month(created_date)::INT AS month_num
    FROM dated"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts with calendar features."""
    return marts.daily_totals(read_requests(spark, data_dir))


DAILY_TOTALS_SQL = f"WITH {HISTORY} {totals_mart('FROM history')}"


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals in ascending date order."""
    return marts.sort_chronologically(daily_totals(spark, data_dir), "target_date")


CHRONOLOGICAL_SQL = f"{DAILY_TOTALS_SQL} ORDER BY target_date"


def training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals as a time series with a timestamp and a floating-point target."""
    return marts.training_series(daily_totals(spark, data_dir))


TRAINING_SERIES_SQL = f"""
    SELECT target_date::TIMESTAMP AS target_ts, total_requests::DOUBLE AS total_requests
    FROM ({DAILY_TOTALS_SQL})"""

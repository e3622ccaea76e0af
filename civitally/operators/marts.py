"""Daily data marts, the dashboard datasets derived from them, and post-load checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
)

from civitally.functions.text import BOROUGH_LABELS, relabel
from civitally.functions.times import HOUR_SECONDS, iso_weekday, midnight, month_number
from civitally.operators.requests import (
    filter_dated,
    response_seconds,
    with_clean_borough,
)

METRIC_KEYS = ("metric_date", "borough", "complaint_type")


def closed_count() -> Column:
    """Return an aggregate expression that counts closed requests (0 if there are none)."""
    return count_if("is_closed").alias("closed_count")


def avg_response_hours() -> Column:
    """Return an aggregate expression averaging non-null response times, ignoring the closed flag.

    Whole seconds sum exactly, so the result does not depend on row order.
    """
    return (avg(response_seconds()) / HOUR_SECONDS).alias("avg_response_hours")


def with_metric_keys(requests: DataFrame) -> DataFrame:
    """Filter to dated requests and add the date and cleaned borough that the marts group by."""
    return with_clean_borough(filter_dated(requests)).withColumn(
        "metric_date", col("created_date")
    )


def daily_metrics(requests: DataFrame) -> DataFrame:
    """Aggregate requests, closures and mean response time by day, cleaned borough and type.

    Undated rows are excluded; a missing borough or complaint type forms its own group.
    """
    return (
        with_metric_keys(requests)
        .groupBy(*METRIC_KEYS)
        .agg(count("*").alias("requests_count"), closed_count(), avg_response_hours())
    )


def to_metric_rows(requests: DataFrame) -> DataFrame:
    """Project each dated request to a mart row, so counts can be summed without building a mart."""
    return with_metric_keys(requests).selectExpr(
        *METRIC_KEYS, "1 AS requests_count", "int(is_closed) AS closed_count"
    )


def borough_location(
    metrics: DataFrame, labels: Mapping[str, str] = BOROUGH_LABELS
) -> DataFrame:
    """Add a borough label for geocoding; unknown boroughs pass through unchanged."""
    return metrics.withColumn("borough_location", relabel(col("borough"), labels))


def calendar_features(df: DataFrame, date_column: str) -> DataFrame:
    """Add the ISO weekday, a weekend flag and the month number."""
    day = col(date_column)
    weekday = iso_weekday(day)
    return df.withColumns(
        {"dow_iso": weekday, "is_weekend": weekday >= 6, "month_num": month_number(day)}
    )


def daily_totals(requests: DataFrame) -> DataFrame:
    """Count requests per creation date and add calendar features. Days with none are omitted."""
    totals = (
        filter_dated(requests)
        .groupBy(col("created_date").alias("target_date"))
        .agg(count("*").alias("total_requests"))
    )
    return calendar_features(totals, "target_date")


def totals_from_metrics(metrics: DataFrame) -> DataFrame:
    """Compute daily totals from the metrics mart to avoid a second scan of the requests."""
    totals = metrics.groupBy(col("metric_date").alias("target_date")).agg(
        F.sum("requests_count").alias("total_requests")
    )
    return calendar_features(totals, "target_date")


def training_series(totals: DataFrame) -> DataFrame:
    """Convert daily totals to model input: a timestamp and a floating-point target."""
    return totals.filter("target_date IS NOT NULL").select(
        midnight(col("target_date")).alias("target_ts"),
        col("total_requests").cast("double").alias("total_requests"),
    )


def borough_map_totals(metrics: DataFrame) -> DataFrame:
    """Return request counts and location labels per borough for the dashboard map."""
    totals = metrics.groupBy("borough").agg(
        F.sum("requests_count").alias("requests_count")
    )
    return borough_location(totals).select(
        "borough", "borough_location", "requests_count"
    )


def daily_trend(metrics: DataFrame) -> DataFrame:
    """Return daily request and closure counts, oldest first, for the dashboard line chart."""
    totals = metrics.groupBy("metric_date").agg(
        F.sum("requests_count").alias("requests_count"),
        F.sum("closed_count").alias("closed_count"),
    )
    return sort_chronologically(totals, "metric_date")


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias("rows_cnt"))


def date_coverage(requests: DataFrame) -> DataFrame:
    """Return one row with the min and max creation dates and row count, including undated rows."""
    return requests.agg(
        F.min("created_date").alias("min_created_date"),
        F.max("created_date").alias("max_created_date"),
        count("*").alias("rows_cnt"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` in ascending order, nulls last."""
    return df.select(*columns).distinct().orderBy(*map(asc_nulls_last, columns))


def sort_chronologically(df: DataFrame, column: str) -> DataFrame:
    """Sort rows by ``column`` from oldest to newest, nulls last."""
    return df.orderBy(asc_nulls_last(column))


def latest_rows(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows, numbered from 1 in ``row_position``.

    Ties are broken by the remaining columns from left to right, ascending with nulls last. Each
    task keeps only its own top rows, which avoids a full sort.
    """
    tiebreakers = [asc_nulls_last(name) for name in df.columns if name != column]
    order = [desc_nulls_last(column), *tiebreakers]
    latest = df.orderBy(*order).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*order)).alias("row_position"), "*"
    )

"""Queries that exercise each read and write operation on warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import marts
from civitally.plans.rebuilds import publish_training_view
from civitally.queries.sql_terms import (
    ARRIVALS,
    BACKFILLED,
    HISTORY,
    RAW,
    metrics_mart,
    totals_mart,
)
from civitally.queries.warehouse_runs import HANDOVER_DAY, build_backfilled_warehouse
from civitally.sources.dataset import read_arrivals, read_requests, read_table
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three columns of the stored typed table by its catalog name, as a SQL user would."""
    table_name = build_backfilled_warehouse(spark, data_dir).identifier(tables.REQUESTS)
    return spark.table(table_name).select("unique_key", "created_date", "borough")


TABLE_SCAN_SQL = f"WITH {HISTORY} SELECT unique_key, created_date, borough FROM history"


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history and arrivals to the raw table without deduplication."""
    warehouse = Warehouse.scratch(spark)
    for table_name in ("raw_requests", "raw_arrivals"):
        warehouse.append(tables.RAW_REQUESTS, read_table(spark, data_dir, table_name))
    return warehouse.read(tables.RAW_REQUESTS)


APPEND_ROWS_SQL = f"FROM raw_requests UNION ALL SELECT {RAW} FROM raw_arrivals"


def reset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the raw table between the history and arrivals appends, leaving only the arrivals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(tables.RAW_REQUESTS, read_table(spark, data_dir, "raw_requests"))
    warehouse.reset(tables.RAW_REQUESTS)
    warehouse.append(tables.RAW_REQUESTS, read_table(spark, data_dir, "raw_arrivals"))
    return warehouse.read(tables.RAW_REQUESTS)


RESET_TABLE_SQL = f"SELECT {RAW} FROM raw_arrivals"


def rebuild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics mart from the arrivals, then overwrite it with historical metrics."""
    warehouse = Warehouse.scratch(spark)
    for requests_df in (read_arrivals(spark, data_dir), read_requests(spark, data_dir)):
        warehouse.replace(tables.DAILY_METRICS, marts.daily_metrics(requests_df))
    return warehouse.read(tables.DAILY_METRICS)


REBUILD_TABLE_SQL = f"WITH {HISTORY} {metrics_mart(BACKFILLED)}"


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the arrivals' daily totals in a table that takes its schema from the query (CTAS)."""
    totals_df = marts.daily_totals(read_arrivals(spark, data_dir))
    return Warehouse.scratch(spark).replace(
        tables.Table("marts", "delivered_totals"), totals_df
    )


CREATE_TABLE_AS_SQL = f"WITH {ARRIVALS} {totals_mart('FROM arrivals')}"


def replace_day(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Overwrite one day of the historical daily totals with the total from the arrivals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        tables.DAILY_TOTALS, marts.daily_totals(read_requests(spark, data_dir))
    )
    arrival_totals_df = marts.daily_totals(read_arrivals(spark, data_dir))
    warehouse.replace_days(tables.DAILY_TOTALS, arrival_totals_df, [day])
    return warehouse.read(tables.DAILY_TOTALS)


REPLACE_DAY_SQL = f"""
    WITH {HISTORY}, {ARRIVALS}
    FROM ({totals_mart("FROM history")}) WHERE target_date <> DATE '{HANDOVER_DAY}'
    UNION ALL
    FROM ({totals_mart("FROM arrivals")}) WHERE target_date = DATE '{HANDOVER_DAY}'"""


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training view over an empty table, populate the table, then read the view."""
    warehouse = Warehouse.scratch(spark)
    publish_training_view(warehouse)
    warehouse.replace(
        tables.DAILY_TOTALS, marts.daily_totals(read_requests(spark, data_dir))
    )
    return warehouse.read_view(tables.TRAINING_SERIES_VIEW)


PUBLISH_VIEW_SQL = f"""
    WITH {HISTORY}
    SELECT created_date::TIMESTAMP AS target_ts, count(*)::DOUBLE AS total_requests
    FROM dated GROUP BY created_date"""

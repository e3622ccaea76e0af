"""Warehouse table definitions and their partitioning, by layer.

``raw`` holds records as ingested, ``typed`` the parsed requests, ``marts`` the dashboard tables,
``star`` the facts and dimensions, ``reports`` the additional analyses, ``models`` the fitted
models, and ``ops`` the ledgers, quarantine tables and run reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col

from civitally import schemas
from civitally.functions.times import try_us_date

LOAD_COLUMN = "load_id"

# The value Spark uses in a partition's folder name when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _as_date(value: Column) -> Column:
    return value.cast("date")


@dataclass(frozen=True)
class Table:
    """A Parquet table.

    Attributes:
        schema: DDL schema. If unset, the table takes the schema of the DataFrame written to it.
        dated_by: Column that holds each row's date, parsed with ``read_date``.
        month_column: If set, the partition column that holds the month of that date.
        by_load: Whether to partition by load ID, so that appends can be retried safely.
    """

    layer: str
    name: str
    schema: str | None = None
    dated_by: str | None = None
    month_column: str | None = None
    by_load: bool = False
    read_date: Callable[[Column], Column] = _as_date

    @property
    def columns(self) -> list[str]:
        """Names of the declared columns."""
        return schemas.column_names(self.schema)

    @property
    def layout(self) -> dict[str, str]:
        """Partition columns and their types, outermost first."""
        load_layout = {LOAD_COLUMN: "string"} if self.by_load else {}
        return (
            {**load_layout, self.month_column: "date"}
            if self.month_column
            else load_layout
        )

    @cached_property
    def day(self) -> Column:
        """Column expression for each row's date."""
        return self.read_date(col(self.dated_by))


RAW_REQUESTS = Table(
    "raw",
    "raw_requests",
    schemas.RAW_REQUESTS,
    dated_by="created_date_str",
    read_date=try_us_date,
    month_column="created_month",
    by_load=True,
)
RAW_PAYLOADS = Table(
    "raw",
    "raw_payloads",
    schemas.LANDED_PAYLOADS,
    dated_by="load_date",
    month_column="load_month",
    by_load=True,
)
REQUESTS = Table(
    "typed",
    "requests",
    schemas.REQUESTS,
    dated_by="created_date",
    month_column="created_month",
    by_load=True,
)
DAILY_METRICS = Table(
    "marts",
    "daily_metrics",
    schemas.DAILY_METRICS,
    dated_by="metric_date",
    month_column="metric_month",
)
DAILY_TOTALS = Table(
    "marts", "daily_totals", schemas.DAILY_TOTALS, dated_by="target_date"
)
KEYLESS_ARRIVALS = Table("ops", "keyless_arrivals", schemas.RAW_ARRIVALS, by_load=True)
KEYLESS_DAILY_ROWS = Table(
    "ops", "keyless_daily_rows", schemas.REQUESTS, dated_by="created_date"
)

# Ledgers that track progress, so that an interrupted job can resume.
INGESTED_FETCHES = Table(
    "ops",
    "ingested_fetches",
    "fetch_id bigint, request_date date, rows_added bigint",
    by_load=True,
)
LOADED_DAYS = Table(
    "ops", "loaded_days", "day date, rows_added bigint, is_final boolean", by_load=True
)
STALE_DAYS = Table("ops", "stale_days", "day date", by_load=True)

# Name of the stream that appends to the typed table; also used in its load IDs.
REQUESTS_STREAM = "marts"

# Views in the marts layer.
BOROUGH_METRICS_VIEW = "borough_metrics"
TRAINING_SERIES_VIEW = "training_series"
EVAL_TRAINING_VIEW = "eval_training"

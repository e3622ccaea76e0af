"""Parsing of raw text into typed requests, and the row filters shared by most reports."""

from __future__ import annotations

import datetime as dt
import enum
import functools
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from civitally import schemas
from civitally.functions.geo import has_valid_coordinates
from civitally.functions.numbers import try_number
from civitally.functions.text import CLOSED_STATUS, last_token, normal_address
from civitally.functions.times import (
    HOUR_SECONDS,
    midnight,
    seconds_between,
    try_us_date,
    try_us_timestamp,
    us_date_variants,
)

# Above this many date strings, a set lookup is faster than testing each prefix in turn.
_MAX_DATE_PREFIX_FILTERS = 32


def closed_by_timestamp() -> Column:
    """Return whether the request has a parseable closing timestamp, regardless of status."""
    return col("closed_at").isNotNull()


def closed_by_status(value: str = CLOSED_STATUS) -> Column:
    """Return whether the status is exactly ``value``; false if the status is null."""
    return col("status").eqNullSafe(value)


class ClosedRule(enum.Enum):
    """Rule for treating a request as closed. Backfills use the timestamp, daily loads the status."""

    TIMESTAMP = "timestamp"
    STATUS = "status"

    def is_closed(self) -> Column:
        """Return the rule as a boolean column."""
        return (
            closed_by_timestamp()
            if self is ClosedRule.TIMESTAMP
            else closed_by_status()
        )


def response_seconds() -> Column:
    """Return signed seconds from creation to closure, or null if either timestamp is null."""
    return seconds_between(col("created_at"), col("closed_at"))


def response_time_hours() -> Column:
    """Return signed hours from creation to closure, or null if either timestamp is null."""
    return response_seconds() / HOUR_SECONDS


@functools.cache
def _parsed_columns() -> dict[str, Column]:
    return {
        "unique_key": try_number(col("unique_key_str")),
        "created_at": try_us_timestamp(col("created_date_str")),
        "closed_at": try_us_timestamp(col("closed_date_str")),
    }


def parse_requests(
    raw: DataFrame, closed_rule: ClosedRule = ClosedRule.TIMESTAMP
) -> DataFrame:
    """Add the typed columns to raw rows, keeping every row and column.

    Unparseable values become null. Spark prunes any columns that the query does not use.
    """
    return raw.withColumns(_parsed_columns()).withColumns(
        {
            "created_date": expr("date(created_at)"),
            "closed_date": expr("date(closed_at)"),
            "response_time_hours": response_time_hours(),
            "is_closed": closed_rule.is_closed(),
        }
    )


def type_requests(
    raw: DataFrame, closed_rule: ClosedRule = ClosedRule.TIMESTAMP
) -> DataFrame:
    """Convert raw rows to the typed table's schema, with one output row per input row."""
    return parse_requests(raw, closed_rule).select(
        *schemas.column_names(schemas.REQUESTS)
    )


def where_parsed(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter on parsed columns without parsing them twice.

    Catalyst pushes a plain filter below the projection by inlining the parse expression. That
    doubles the main cost of a scan, and such a filter cannot use file statistics for data skipping.
    Passing the condition through a generator blocks the predicate pushdown.
    """
    predicate = expr(condition) if isinstance(condition, str) else condition
    return (
        df.withColumn("passes", explode(array(predicate)))
        .filter("passes")
        .drop("passes")
    )


def filter_dated(df: DataFrame, column: str = "created_date") -> DataFrame:
    """Keep rows with a non-null date in ``column``."""
    return where_parsed(df, f"{column} IS NOT NULL")


def filter_keyed(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``unique_key``."""
    return where_parsed(df, "unique_key IS NOT NULL")


def filter_timed(df: DataFrame) -> DataFrame:
    """Keep rows that closed at or after their creation time."""
    return where_parsed(df, "closed_at >= created_at")


def filter_located(df: DataFrame) -> DataFrame:
    """Keep rows whose coordinates are within the city's bounding box."""
    return df.filter(has_valid_coordinates())


def filter_day(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Keep rows whose date column equals ``day``."""
    return df.filter(col(column) == day)


def filter_in_days(
    df: DataFrame, date_column: Column, days: Collection[dt.date]
) -> DataFrame:
    """Keep rows whose ``date_column`` is in ``days``. Supports Parquet predicate pushdown."""
    return (
        df.withColumn("own_day", date_column)
        .filter(_own_day_predicate(days))
        .drop("own_day")
    )


def filter_created_on(raw: DataFrame, days: Collection[dt.date]) -> DataFrame:
    """Keep raw rows created on the given days, without parsing every timestamp.

    Only strings that match one of the days are parsed. For a small number of days, this prefilter
    is pushed down to the Parquet scan, which skips the rest of a file sorted by the date string.
    """
    date_literals = sorted(
        f"'{text}'" for day in days for text in us_date_variants(day)
    )
    if len(date_literals) <= _MAX_DATE_PREFIX_FILTERS:
        prefilter = " OR ".join(
            f"startswith(created_date_str, {text})" for text in date_literals
        )
    else:
        prefilter = (
            f"substring_index(created_date_str, ' ', 1) IN ({', '.join(date_literals)})"
        )
    return filter_in_days(
        raw.filter(prefilter or "false"), try_us_date(col("created_date_str")), days
    )


def exclude_days(
    df: DataFrame, date_column: Column, days: Collection[dt.date]
) -> DataFrame:
    """Return the complement of ``filter_in_days``, including rows with a null date."""
    not_in_days = f"({_own_day_predicate(days)}) IS NOT TRUE"
    return df.withColumn("own_day", date_column).filter(not_in_days).drop("own_day")


def _own_day_predicate(days: Collection[dt.date]) -> str:
    # Build a SQL string: ``isin`` calls the JVM per value, which takes seconds for a year of dates.
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return f"own_day IN ({date_literals})" if days else "false"


def filter_day_window(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Keep rows with a timestamp from midnight on ``day`` up to, but excluding, the next midnight."""
    start = midnight(lit(day))
    end = midnight(lit(day + dt.timedelta(days=1)))
    return df.filter((col(column) >= start) & (col(column) < end))


def with_clean_borough(df: DataFrame) -> DataFrame:
    """Replace ``borough`` with its last word to strip district numbers."""
    return df.withColumn("borough", last_token(col("borough")))


def with_address(df: DataFrame) -> DataFrame:
    """Keep rows with a non-blank address and add its normalized form as ``address``."""
    non_blank = df.filter("trim(incident_address) <> ''")
    return non_blank.withColumn("address", normal_address(col("incident_address")))

"""Daily time series of request counts.

The daily aggregation is the only step of a time-series job that scales with the number of requests.
After it, each series has at most one row per day, so a window partitioned by series is safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from civitally.operators.requests import filter_dated, with_clean_borough
from civitally.storage.scratch import materialize


class DateSpan(NamedTuple):
    """First and last date as literal columns; both are null if there are no dates."""

    first: Column
    last: Column


def daily_counts(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``requests_count`` per key and creation ``day``, with cleaned borough names."""
    counts = (
        with_clean_borough(filter_dated(requests))
        .groupBy(*keys, col("created_date").alias("day"))
        .agg(count("*").alias("requests_count"))
    )
    return materialize(counts)


def date_span(df: DataFrame, column: str = "day") -> DateSpan:
    """Return the minimum and maximum date in a column."""
    bounds = df.selectExpr(f"string(min({column}))", f"string(max({column}))").first()
    return DateSpan(*(lit(bound).cast("date") for bound in bounds))


def distinct_days(df: DataFrame, column: str) -> list[dt.date]:
    """Return a column's distinct non-null dates, sorted. Collects only one row per date."""
    rows = df.select(column).distinct().collect()
    return sorted(row[0] for row in rows if row[0] is not None)


def fill_calendar(
    counts: DataFrame,
    keys: Sequence[str],
    span: DateSpan,
    value_columns: Sequence[str] = ("requests_count",),
) -> DataFrame:
    """Sum ``value_columns`` per series and ``day`` in the span, filling missing days with 0.

    Each series ends up in one partition, so windows over it need no further shuffle.
    """
    date_spine = when(span.first <= span.last, sequence(span.first, span.last))
    zero_rows = (
        counts.select(*keys)
        .distinct()
        .select(
            *keys,
            explode(date_spine).alias("day"),
            *[lit(0).alias(name) for name in value_columns],
        )
    )
    observed = counts.filter(col("day").between(span.first, span.last))
    return (
        observed.select(*keys, "day", *value_columns)
        .unionByName(zero_rows)
        .repartition(*keys)
        .groupBy(*keys, "day")
        .agg(*[F.sum(name).alias(name) for name in value_columns])
    )

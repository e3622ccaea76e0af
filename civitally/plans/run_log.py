"""Logging helper for job reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

_LOGGED_ROWS = 1000


def log_rows(report: DataFrame, row_format: str) -> DataFrame:
    """Log a report's rows in sorted order using ``row_format``, and return the full report.

    Log output is truncated after ``_LOGGED_ROWS`` rows.
    """
    rows = report.orderBy(*report.columns).take(_LOGGED_ROWS + 1)
    for row in rows[:_LOGGED_ROWS]:
        log.info(row_format, *row)
    if len(rows) > _LOGGED_ROWS:
        log.info("The report goes on; the job returns all of it")
    return report

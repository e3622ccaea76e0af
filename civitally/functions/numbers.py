"""Numeric parsing and per-row terms for error metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_divide, when

# Spark's casts also accept tabs, "1d" and "0x1p3", so validate the decimal format first.
_NUMERAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def try_number(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, rounding half away from zero.

    ``007``, `` 7 `` and ``7.4`` all return 7; ``7,000``, ``X7`` and overflows return null.
    """
    magnitude = F.abs(text.try_cast("double"))
    # Check the magnitude to avoid decimal arithmetic on extreme exponents such as 1e-999999999.
    rounded = when(magnitude < 0.1, 0).when(
        magnitude < 1e19, text.try_cast("decimal(20,0)").try_cast("bigint")
    )
    return when(
        text.rlike(rf"\A *{_NUMERAL} *\z"), coalesce(text.try_cast("bigint"), rounded)
    )


def try_double(text: Column) -> Column:
    """Parse a decimal string, ``NaN`` or ``Infinity`` as a double; null if invalid."""
    return when(
        text.rlike(rf"\A *(?:{_NUMERAL}|NaN|[+-]?Infinity) *\z"),
        text.try_cast("double"),
    )


class ErrorTerms(NamedTuple):
    """One prediction's contribution to MAE, RMSE and MAPE."""

    absolute: Column
    squared: Column
    percent: Column


def error_terms(predicted: Column, actual: Column) -> ErrorTerms:
    """Compute absolute, squared and percentage error; the percentage is null if ``actual`` is 0."""
    abs_error = F.abs(predicted - actual).cast("double")
    return ErrorTerms(
        abs_error, abs_error * abs_error, try_divide(abs_error, actual) * 100
    )

"""Normalization and labelling of string columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

# The only status that marks a request as complete.
CLOSED_STATUS = "Closed"

# The five normalized borough names, mapped to their geocoding labels.
BOROUGH_LABELS = {
    "BRONX": "Bronx, New York City, USA",
    "BROOKLYN": "Brooklyn, New York City, USA",
    "MANHATTAN": "Manhattan, New York City, USA",
    "QUEENS": "Queens, New York City, USA",
    "ISLAND": "Staten Island, New York City, USA",
}


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def last_token(text: Column) -> Column:
    """Return the last space-delimited token, or null if it is empty.

    Used to normalize boroughs: ``03 BRONX`` to ``BRONX`` and ``STATEN ISLAND`` to ``ISLAND``.
    """
    return blank_to_null(substring_index(text, " ", -1))


def known_borough(text: Column) -> Column:
    """Return the normalized borough name, or null if it is not one of the five boroughs."""
    borough = substring_index(text, " ", -1)
    return when(borough.isin(*BOROUGH_LABELS), borough)


def normal_address(text: Column) -> Column:
    """Uppercase and trim an address and collapse repeated spaces; null if the result is empty."""
    return blank_to_null(regexp_replace(trim(upper(text)), " {2,}", " "))


def is_zip_code(text: Column) -> Column:
    """Return whether the text is exactly five ASCII digits."""
    return text.isNotNull() & text.rlike(r"\A\d{5}\z")


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first branch whose condition is true, otherwise ``default``."""
    expr = None
    for condition, value in branches:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def relabel(text: Column, labels: Mapping[str, str]) -> Column:
    """Map values to their labels, leaving unmapped values unchanged."""
    return case_when(((text == value, label) for value, label in labels.items()), text)


def service_file_name(day: Column) -> Column:
    """Return the landing file name for a day of service records: ``API_yyyyMMdd.json``."""
    return concat(lit("API_"), translate(day.cast("string"), "-", ""), lit(".json"))


def shard_file_name(shard_number: Column) -> Column:
    """Return the file name for a shard, such as ``part_01.csv``."""
    return format_string("part_%02d.csv", shard_number)

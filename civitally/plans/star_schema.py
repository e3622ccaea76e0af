"""Star schema for BI tools: a request fact table and four dimensions."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    month,
    year,
)

from civitally.functions.times import iso_weekday
from civitally.operators.changes import ARRIVAL_ORDER, first_per_key
from civitally.operators.joins import anti_join_new_keys, join_null_safe
from civitally.operators.ordered import number_rows
from civitally.operators.requests import parse_requests, with_clean_borough
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_star_table = functools.partial(Table, "star", by_load=True)

FACTS = _star_table(
    "requests",
    "unique_key bigint, date_id int, agency_id bigint, complaint_id bigint, place_id bigint, "
    "response_time_hours double",
)

# The first column of each dimension is its surrogate key.
DATES = _star_table("dates", "date_id int, created_date date, dow_iso int")
TEXT_DIMENSIONS = (
    _star_table("agencies", "agency_id bigint, agency string, agency_name string"),
    _star_table(
        "complaints", "complaint_id bigint, complaint_type string, descriptor string"
    ),
    _star_table("places", "place_id bigint, borough string, incident_zip string"),
)
DIMENSIONS = (DATES, *TEXT_DIMENSIONS)

STAR_VIEW = "request_star"
UNDATED_ID = 0

_DIMENSION_TEXT_COLUMNS = [
    name for dimension in TEXT_DIMENSIONS for name in dimension.columns[1:]
]
_REQUIRED_COLUMNS = [
    "unique_key",
    "created_date",
    "response_time_hours",
    *_DIMENSION_TEXT_COLUMNS,
]


def build_star(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Rebuild the fact table from typed ``requests``, and return the denormalized view.

    Dimensions are append-only, so surrogate keys saved by reports stay stable across rebuilds.
    """
    warehouse.replace(FACTS, _build_facts(warehouse, requests))
    verify_star(warehouse)
    return publish_star_view(warehouse)


def extend_star(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Append the first arrival of each new key to the fact table, and return the view.

    Dimension members are written before their facts, so the job is safe to restart.
    """
    first_arrivals = materialize(
        first_per_key(
            parse_requests(arrivals).select(*ARRIVAL_ORDER, *_REQUIRED_COLUMNS)
        )
    )
    new_rows = anti_join_new_keys(first_arrivals, warehouse.read(FACTS), is_stored=True)
    log.info(
        "Added %d facts",
        warehouse.append(FACTS, _build_facts(warehouse, new_rows)).count(),
    )
    verify_star(warehouse)
    return publish_star_view(warehouse)


def verify_star(warehouse: Warehouse) -> None:
    """Raise a ``RuntimeError`` unless every fact matches exactly one member in each dimension."""
    id_columns = [dimension.columns[0] for dimension in DIMENSIONS]
    keys = (
        warehouse.read(FACTS)
        .unpivot([], id_columns, "name", "id")
        .withColumn("members", lit(0))
    )
    for dimension, id_column in zip(DIMENSIONS, id_columns):
        keys = keys.union(
            warehouse.read(dimension).select(lit(id_column), id_column, lit(1))
        )
    member_counts = keys.groupBy("name", "id").agg(F.sum("members").alias("members"))
    if violation := member_counts.filter("members <> 1").first():
        raise RuntimeError(
            f"The {violation.name} {violation.id} has {violation.members} members"
        )


def publish_star_view(warehouse: Warehouse) -> DataFrame:
    """Publish a denormalized view that joins the fact table to its dimensions."""
    joins = " ".join(
        f"JOIN {{{dim.name}}} USING ({dim.columns[0]})" for dim in DIMENSIONS
    )
    dimension_columns = ", ".join(
        name for dim in TEXT_DIMENSIONS for name in dim.columns
    )
    columns = f"unique_key, date_id, dow_iso, {dimension_columns}, response_time_hours"
    sources = {table.name: table for table in (FACTS, *DIMENSIONS)}
    query = f"SELECT {columns} FROM {{{FACTS.name}}} {joins}"
    return warehouse.publish_view(STAR_VIEW, query, **sources)


def _build_facts(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Insert missing dimension members, and return the requests with their surrogate keys."""
    day = col("created_date")
    date_id = coalesce(
        year(day) * 10_000 + month(day) * 100 + F.day(day), lit(UNDATED_ID)
    )
    rows = materialize(
        with_clean_borough(requests).select(
            *_REQUIRED_COLUMNS, date_id.alias("date_id")
        )
    )
    undated = warehouse.spark.sql(f"SELECT {UNDATED_ID}, date(NULL)")
    dates = rows.select("date_id", day).union(undated).distinct()
    new_dates = dates.join(warehouse.read(DATES), "date_id", "left_anti")
    warehouse.append(DATES, new_dates.withColumn("dow_iso", iso_weekday(day)))
    facts = rows
    for dimension in TEXT_DIMENSIONS:
        _insert_dimension_members(warehouse, dimension, rows)
        facts = join_null_safe(facts, warehouse.read(dimension), dimension.columns[1:])
    return facts


def _insert_dimension_members(
    warehouse: Warehouse, dimension: Table, rows: DataFrame
) -> None:
    """Append new attribute combinations with surrogate keys that follow the current maximum."""
    (id_column, *attributes), members = dimension.columns, warehouse.read(dimension)
    new_members = join_null_safe(
        rows.select(attributes).distinct(), members, attributes, "left_anti"
    )
    with_sort_key = materialize(new_members).withColumn(
        "turn", monotonically_increasing_id()
    )
    max_id = members.agg(coalesce(F.max(id_column), lit(0))).first()[0]
    numbered = number_rows(with_sort_key, [], "turn", id_column)
    warehouse.append(dimension, numbered.withColumn(id_column, col(id_column) + max_id))

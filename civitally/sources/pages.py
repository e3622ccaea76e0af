"""Parse API responses into records and audit each attempt to fetch a day.

A page is *valid* if its status is 200 and its body is a JSON array of objects, and *partial* if it
is valid but has fewer records than requested. A fetch is *complete* if it has contiguous valid
pages from offset 0 through a partial page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    forall,
    inline,
    struct,
    transform,
    when,
)

from civitally.functions.json_values import is_object, json_field, parse_elements
from civitally.functions.text import service_file_name
from civitally.functions.times import try_iso_timestamp
from civitally.operators.joins import broadcast_if_small
from civitally.operators.ordered import number_rows
from civitally.operators.requests import where_parsed
from civitally.storage.scratch import materialize, spread


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each valid page's body with a ``records`` array. Invalid pages keep their body.

    Parsing dominates the cost of processing pages. The functions below accept raw or parsed pages,
    so a job that reads them more than once should materialize this result.
    """
    if "records" in pages.columns:
        return pages
    success_body = when(col("http_status") == 200, col("body"))
    return (
        spread(pages, "fetch_id", "page_offset")
        .withColumn("records", parse_elements(success_body))
        .withColumn("records", when(forall("records", is_object), col("records")))
        .withColumn("body", when(col("records").isNull(), col("body")))
    )


def get_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid pages with a rejection ``reason``."""
    reason = """CASE WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'error_status' ELSE 'not_a_list_of_records' END"""
    rejected = where_parsed(parse_pages(pages), "records IS NULL")
    return rejected.drop("records").withColumn("reason", expr(reason))


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with its 1-based ``position`` in the page."""
    # The outer variant stops Catalyst from inferring a filter that would parse each body again.
    exploded = parse_pages(pages).selectExpr(
        "fetch_id",
        "page_offset",
        "request_date",
        "posexplode_outer(records) AS (index, payload)",
    )
    return exploded.filter("index IS NOT NULL").selectExpr(
        "fetch_id",
        "page_offset",
        "index + 1 AS position",
        "request_date",
        "payload AS raw_payload",
    )


def land_json_payloads(pages: DataFrame) -> DataFrame:
    """Convert records from valid pages to landing rows, using the request date as the load date."""
    return explode_page_records(pages).select(
        col("request_date").alias("load_date"),
        service_file_name(col("request_date")).alias("file_name"),
        expr("page_offset + position AS row_number_in_file"),
        "raw_payload",
    )


def compute_page_sizes(pages: DataFrame) -> DataFrame:
    """Materialize pages without bodies, with ``records`` as a count (null for invalid pages)."""
    page_sizes = parse_pages(pages).withColumn("records", array_size("records"))
    return materialize(page_sizes.drop("body"))


def summarize_fetches(page_sizes: DataFrame) -> DataFrame:
    """Aggregate ``compute_page_sizes`` into page counts, completeness and end offset per fetch."""
    is_faulty = "records IS NULL OR page_offset <> (page_number - 1) * page_limit"
    ends_before_fault = (
        "end_offset IS NOT NULL AND coalesce(end_offset < fault_offset, true)"
    )
    return (
        number_rows(page_sizes, ["fetch_id"], "page_offset", "page_number")
        .groupBy("fetch_id")
        .agg(
            expr("min(request_date) AS request_date"),
            expr("count(*) AS pages"),
            expr("count(records) AS good_pages"),
            expr("count_if(page_offset = 0 AND records >= page_limit) > 0 AS hits_cap"),
            expr("min(page_offset) FILTER (WHERE records < page_limit) AS end_offset"),
            expr(f"min(page_offset) FILTER (WHERE {is_faulty}) AS fault_offset"),
        )
        .withColumn("is_complete", expr(ends_before_fault))
        .drop("fault_offset")
    )


def summarize_paged_fetches(pages: DataFrame) -> DataFrame:
    """Like ``summarize_fetches``, for paginated fetches where only the last page can fail."""
    partial_page_filter = "FILTER (WHERE array_size(records) < page_limit)"
    return (
        parse_pages(pages)
        .groupBy("fetch_id", "request_date")
        .agg(
            expr("count(*) AS pages"),
            expr(f"min(page_offset) {partial_page_filter} AS end_offset"),
        )
        .withColumn("is_complete", col("end_offset").isNotNull())
    )


def get_complete_fetch_pages(pages: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the pages of each complete fetch in ``summaries``, through its first partial page."""
    end_offsets = summaries.filter("is_complete").select("fetch_id", "end_offset")
    return (
        pages.join(end_offsets, "fetch_id")
        .filter("page_offset <= end_offset")
        .drop("end_offset")
    )


def get_complete_fetch_records(pages: DataFrame) -> DataFrame:
    """Return the records of complete fetches, excluding failed or unfinished fetches."""
    parsed = materialize(parse_pages(pages))
    summaries = broadcast_if_small(summarize_fetches(compute_page_sizes(parsed)))
    return explode_page_records(get_complete_fetch_pages(parsed, summaries))


def get_first_page_records(pages: DataFrame) -> DataFrame:
    """Return records from valid pages at offset 0, as a single capped request per fetch would."""
    return explode_page_records(pages.filter("page_offset = 0"))


def find_truncated_fetches(pages: DataFrame) -> DataFrame:
    """Return fetches whose last page is full, meaning the API may have more data for that day."""
    return (
        parse_pages(pages)
        .groupBy("fetch_id", "request_date")
        .agg(
            expr("max_by(array_size(records) >= page_limit, page_offset) AS ends_full")
        )
        .filter("ends_full")
        .drop("ends_full")
    )


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Audit each fetch for failed pages, pagination duplicates, date mismatches and truncation."""

    def extract_audit_fields(record: Column) -> Column:
        day = try_iso_timestamp(json_field(record, "$.created_date")).cast("date")
        return struct(
            json_field(record, "$.unique_key").alias("key_text"), day.alias("day")
        )

    pruned = materialize(
        parse_pages(pages)
        .withColumn("records", transform("records", extract_audit_fields))
        .drop("body")
    )
    summaries = materialize(summarize_fetches(compute_page_sizes(pruned)))
    record_metrics = (
        pruned.select("fetch_id", inline("records"))
        .join(
            broadcast_if_small(summaries.select("fetch_id", "request_date")), "fetch_id"
        )
        .groupBy("fetch_id")
        .agg(
            expr("count(*) AS records"),
            expr("count(key_text) - count(DISTINCT key_text) AS repeated_keys"),
            expr("count_if(day <> request_date) AS outside_day"),
            expr("count_if(day IS NULL) AS undated"),
        )
    )
    count_cols = ["records", "repeated_keys", "outside_day", "undated"]
    return (
        summaries.join(record_metrics, "fetch_id", "left")
        .fillna(0, count_cols)
        .select(
            "fetch_id",
            "request_date",
            "pages",
            "good_pages",
            "is_complete",
            *count_cols,
            "hits_cap",
        )
    )

"""Data quality checks for issues that permissive loading hides: invalid rows, drift and gaps."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    lower,
    map_entries,
    min_by,
    pandas_udf,
    regexp_replace,
    schema_of_variant,
    sha2,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from civitally.functions.geo import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    has_valid_coordinates,
)
from civitally.functions.json_values import is_object, json_type, members
from civitally.functions.text import (
    case_when,
    is_zip_code,
    known_borough,
    normal_address,
)
from civitally.functions.times import month_start, week_start
from civitally.operators.joins import broadcast_if_small, join_null_safe
from civitally.operators.marts import METRIC_KEYS, daily_metrics
from civitally.operators.requests import (
    closed_by_status,
    closed_by_timestamp,
    filter_dated,
    with_clean_borough,
)
from civitally.operators.series import daily_counts, date_span, fill_calendar
from civitally.sources.payloads import is_service_payload, with_parsed_payload
from civitally.storage.scratch import materialize

# Placeholders that the feeds use for an unknown borough and an unknown postal code.
UNKNOWN_BOROUGH = "Unspecified"
UNKNOWN_ZIP = "00000"

DRIFT_COLUMNS = ("agency", "complaint_type", "location_type", "borough")

# Spaces, tabs, line breaks and non-breaking spaces.
_WHITE_SPACE = r"[ \t\n\r\xA0]+"


def has_real_zip() -> Column:
    """Return whether the postal code has five digits and is not the placeholder."""
    zip_code = col("incident_zip")
    return is_zip_code(zip_code) & (zip_code != UNKNOWN_ZIP)


def raw_quality_report(requests: DataFrame) -> DataFrame:
    """Count rows with unparseable or invalid values, per agency and quality check."""
    error_conditions = {
        "bad_created": expr("created_at IS NULL"),
        "bad_closed": expr("closed_at IS NULL AND closed_date_str <> ''"),
        "negative_hours": expr("closed_at < created_at"),
        "no_borough": expr(f"borough IS NULL OR borough = '{UNKNOWN_BOROUGH}'"),
        "bad_zip": ~is_zip_code(col("incident_zip")),
        "unlocated": ~has_valid_coordinates(),
    }
    # Pre-aggregate to one row per key and agency, regardless of the number of duplicates.
    per_key = (
        with_clean_borough(requests)
        .groupBy("agency", "unique_key")
        .agg(
            count("*").alias("copies"),
            *[
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ],
        )
        .withColumn("key_rows", expr("sum(copies) OVER (PARTITION BY unique_key)"))
    )
    return per_key.groupBy("agency").agg(
        expr("sum(copies) AS total_rows"),
        expr("sum(if(unique_key IS NULL, copies, 0)) AS bad_key"),
        expr(
            "sum(if(unique_key IS NOT NULL AND key_rows > 1, copies, 0)) AS repeated_key"
        ),
        *[F.sum(name).alias(name) for name in error_conditions],
    )


def closed_rule_disagreement(requests: DataFrame) -> DataFrame:
    """Compare the timestamp and status definitions of "closed" per month and agency."""
    by_time = closed_by_timestamp()
    by_status = closed_by_status()
    return (
        filter_dated(requests)
        .groupBy(month_start("created_date").alias("month"), "agency")
        .agg(
            count_if(by_time & by_status).alias("closed_by_both"),
            count_if(by_time & ~by_status).alias("time_only"),
            count_if(~by_time & by_status).alias("status_only"),
            count_if(~by_time & ~by_status).alias("closed_by_neither"),
            (count_if(by_time != by_status) / count("*")).alias("disagreement_share"),
        )
    )


def complaint_type_spellings(requests: DataFrame) -> DataFrame:
    """Map every spelling of a complaint type to its most frequent spelling.

    Spellings are equivalent if they differ only in Unicode composition, case or whitespace.
    Spark has no NFC function, so that step runs in Python, on the distinct spellings only.
    """

    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    normalized = trim(
        regexp_replace(lower(normalize_nfc("complaint_type")), _WHITE_SPACE, " ")
    )
    type_window = Window.partitionBy("folded")
    sort_key = struct(-col("requests_count"), "complaint_type")
    return (
        requests.where("complaint_type IS NOT NULL")
        .groupBy("complaint_type")
        .agg(count("*").alias("requests_count"))
        .withColumn("folded", normalized)
        .select(
            "complaint_type",
            min_by("complaint_type", sort_key)
            .over(type_window)
            .alias("canonical_type"),
            "requests_count",
            F.sum("requests_count").over(type_window).alias("type_requests"),
        )
    )


def series_gaps(requests: DataFrame) -> DataFrame:
    """Find each borough's runs of days without requests and count the days also empty citywide."""
    counts = daily_counts(requests, ["borough"])
    return (
        fill_calendar(counts, ["borough"], date_span(counts))
        .withColumn("city_count", expr("sum(requests_count) OVER (PARTITION BY day)"))
        .where("requests_count = 0")
        .withColumn(
            "run", expr("day - row_number() OVER (PARTITION BY borough ORDER BY day)")
        )
        .groupBy("borough", "run")
        .agg(
            expr("min(day) AS gap_start"),
            expr("max(day) AS gap_end"),
            expr("int(count(*)) AS gap_days"),
            expr("int(count_if(city_count = 0)) AS citywide_days"),
        )
        .drop("run")
    )


def borough_repair_by_zip(raw: DataFrame) -> DataFrame:
    """Return rows without a valid borough, imputing the most common one for their postal code."""
    df = raw.withColumn("known", known_borough(col("borough")))
    borough_by_zip = (
        df.where(col("known").isNotNull() & has_real_zip())
        .groupBy("incident_zip", "known")
        .agg(count("*").alias("votes"))
        .groupBy("incident_zip")
        .agg(
            expr("min_by(known, (-votes, known)) AS repaired_borough"),
            expr("max(votes) / sum(votes) AS vote_share"),
        )
    )
    # Safe to broadcast: five-digit postal codes keep the lookup under 100,000 rows.
    return (
        df.where("known IS NULL")
        .join(broadcast(borough_by_zip), "incident_zip", "left")
        .select(
            "unique_key_str",
            "incident_zip",
            "borough",
            "repaired_borough",
            "vote_share",
        )
    )


def coordinate_repair(raw: DataFrame) -> DataFrame:
    """Return rows without valid coordinates, with imputed coordinates and the ``method`` used.

    In order of preference: the row's latitude and longitude swapped, the most frequent coordinates
    for its address and postal code, then the mean coordinates for its postal code.
    """
    address_keys = ["address", "incident_zip"]
    df = raw.withColumn("address", normal_address(col("incident_address")))
    located = df.where(has_valid_coordinates())
    unlocated = df.where(~has_valid_coordinates())
    addresses_to_repair = broadcast_if_small(
        unlocated.select(*address_keys).dropna().distinct()
    )
    by_address = (
        located.join(addresses_to_repair, address_keys, "left_semi")
        .groupBy(*address_keys, "latitude", "longitude")
        .agg(count("*").alias("votes"))
        .groupBy(*address_keys)
        .agg(
            expr(
                "min_by((latitude, longitude), (-votes, latitude, longitude)) AS at_address"
            )
        )
    )
    by_zip = (
        located.where(has_real_zip())
        .groupBy("incident_zip")
        .agg(
            expr(
                "struct(avg(latitude) AS latitude, avg(longitude) AS longitude) AS in_zip"
            )
        )
    )
    is_swapped = col("longitude").between(*LATITUDE_RANGE)
    is_swapped &= col("latitude").between(*LONGITUDE_RANGE)
    candidates = {
        "swapped": when(
            is_swapped, expr("(longitude AS latitude, latitude AS longitude)")
        ),
        "address": col("at_address"),
        "postal_code": col("in_zip"),
    }
    point = coalesce(*candidates.values())
    # Safe to broadcast by_zip: five-digit postal codes keep it under 100,000 rows.
    return (
        unlocated.join(broadcast_if_small(by_address), address_keys, "left")
        .join(broadcast(by_zip), "incident_zip", "left")
        .select(
            "unique_key_str",
            "incident_address",
            "incident_zip",
            case_when(
                (candidate.isNotNull(), name) for name, candidate in candidates.items()
            ).alias("method"),
            point["latitude"].alias("repaired_latitude"),
            point["longitude"].alias("repaired_longitude"),
        )
    )


def delivery_drift(
    arrivals: DataFrame, history: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure distribution drift from the history, per delivery week and categorical column.

    ``distance`` is the total variation distance: the share of the week's rows that must change for
    the distributions to match. This detects a recoded column before it splits groups in the marts.
    """

    def count_values(df: DataFrame, *keys: str) -> DataFrame:
        unpivoted = with_clean_borough(df).unpivot(
            list(keys), list(columns), "column_name", "value"
        )
        return unpivoted.groupBy(*keys, "column_name", "value").agg(
            count("*").alias("copies")
        )

    baseline_share = col("copies") / history.agg(count("*")).scalar()
    baseline = count_values(history).select(
        "column_name", "value", baseline_share.alias("usual_share")
    )
    by_week = arrivals.withColumn("week_start", week_start(expr("date(arrived_at)")))
    group_keys = ["week_start", "column_name"]
    return (
        join_null_safe(
            count_values(by_week, "week_start"),
            baseline,
            ["column_name", "value"],
            "left",
        )
        .withColumn(
            "share",
            col("copies") / F.sum("copies").over(Window.partitionBy(*group_keys)),
        )
        .withColumn("excess", expr("greatest(share - coalesce(usual_share, 0), 0)"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(copies) AS arrived_rows"),
            expr("sum(excess) AS distance"),
            expr("count_if(usual_share IS NULL) AS new_values"),
            expr("min_by(value, (-excess, value)) AS most_risen_value"),
        )
    )


def mart_drift(requests: DataFrame, metrics: DataFrame, totals: DataFrame) -> DataFrame:
    """Reconcile the stored marts with the typed requests and return the days that differ."""
    expected = daily_metrics(requests).withColumn("is_stored", lit(False))
    measures = "(requests_count, closed_count, avg_response_hours)"
    is_match = f"count(*) = 2 AND count_if(is_stored) = 1 AND min({measures}) = max({measures})"
    count_columns = [
        "typed_requests",
        "metrics_requests",
        "totals_requests",
        "stale_groups",
    ]
    stored_totals = totals.selectExpr(
        "target_date AS metric_date", "total_requests AS totals_requests"
    )
    return (
        expected.unionByName(metrics.withColumn("is_stored", lit(True)))
        .groupBy(*METRIC_KEYS)
        .agg(
            expr("sum(requests_count) FILTER (WHERE NOT is_stored) AS typed_requests"),
            expr("sum(requests_count) FILTER (WHERE is_stored) AS metrics_requests"),
            expr(f"int(NOT ({is_match})) AS stale_groups"),
        )
        .unionByName(stored_totals, allowMissingColumns=True)
        .groupBy("metric_date")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns])
        .where("stale_groups > 0 OR totals_requests <> typed_requests")
    )


def payload_schema_drift(landed: DataFrame) -> DataFrame:
    """Profile the landed payloads' keys, two levels deep, with types, frequencies and load dates.

    Payloads are grouped by schema first, so only one payload per group needs to be flattened.
    """
    payload = col("raw_payload")

    def describe_fields(value: Column, prefix: Column) -> Column:
        return transform(
            map_entries(members(value)),
            lambda entry: struct(
                concat(prefix, entry["key"]).alias("path"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )

    nested_objects = F.filter(
        map_entries(members(payload)), lambda entry: is_object(entry["value"])
    )
    nested_fields = transform(
        nested_objects,
        lambda entry: describe_fields(entry["value"], concat(entry["key"], lit("."))),
    )
    paths = array_distinct(
        concat(describe_fields(payload, lit("")), flatten(nested_fields))
    )
    schema_groups = (
        with_parsed_payload(landed)
        .groupBy(
            unhex(sha2(schema_of_variant(payload), 256)).alias("shape"),
            when(is_service_payload(), "api").otherwise("csv").alias("source"),
        )
        .agg(
            any_value(payload).alias("raw_payload"),
            count("*").alias("payloads"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    # Append a null sentinel per schema to count each source's objects in the same pass.
    path_counts = materialize(
        schema_groups.where(is_object(payload))
        .select("*", inline(concat(paths, array(lit(None)))))
        .groupBy("source", "path", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.min("first_load_date").alias("first_load_date"),
            F.max("last_load_date").alias("last_load_date"),
        )
    )
    # Safe to broadcast: there are only two sources.
    source_totals = path_counts.where("path IS NULL").selectExpr(
        "source", "payloads AS objects"
    )
    return (
        path_counts.where("path IS NOT NULL")
        .join(broadcast(source_totals), "source")
        .selectExpr(
            "source",
            "path",
            "json_type",
            "payloads",
            "payloads / objects AS share",
            "first_load_date",
            "last_load_date",
        )
    )


def landing_replay_audit(landed: DataFrame) -> DataFrame:
    """Report replayed rows, conflicting positions and the resume position for each landed file."""
    file_keys = ["load_date", "file_name"]
    per_position = landed.groupBy(
        *file_keys, col("row_number_in_file").alias("position")
    ).agg(
        expr("count(*) AS copies"),
        expr("count(DISTINCT sha2(string(raw_payload), 256)) AS versions"),
    )
    # The first missing position is 1 or follows an existing one. Add these candidates with zero
    # counts and check which still sum to zero, which avoids sorting each file's positions.
    candidate_positions = """inline(array(
        named_struct('position', position, 'copies', copies, 'versions', versions),
        named_struct('position', try_add(position, 1), 'copies', 0L, 'versions', 0L),
        named_struct('position', 1L, 'copies', 0L, 'versions', 0L)))"""
    return (
        per_position.selectExpr(*file_keys, candidate_positions)
        .groupBy(*file_keys, "position")
        .agg(F.sum("copies").alias("copies"), F.sum("versions").alias("versions"))
        .groupBy(*file_keys)
        .agg(
            expr("sum(copies) AS landed_rows"),
            expr("count_if(copies > 0) AS positions"),
            expr("sum(copies - versions) AS replayed_rows"),
            expr("count_if(versions > 1) AS conflicting_positions"),
            expr("max(position) FILTER (WHERE copies > 0) AS last_position"),
            expr(
                "min(position) FILTER (WHERE copies = 0 AND position >= 1) AS resume_at"
            ),
        )
    )

"""Record linkage between rows without a usable key and the requests they describe.

A match has the same creation time and differs in at most one match field. Each row gets one
signature of all fields plus a leave-one-out signature per field, and rows are joined on signature.
Keys are counted per signature, which avoids a pairwise join when many requests share a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
)

from civitally.functions.text import blank_to_null, normal_address
from civitally.operators.joins import broadcast_if_small
from civitally.operators.requests import filter_keyed, where_parsed
from civitally.storage.scratch import materialize

_EXACT_MATCH_COLUMNS = ("agency", "complaint_type", "descriptor", "incident_zip")
_NUM_MATCH_FIELDS = len(_EXACT_MATCH_COLUMNS) + 1
_PROFILE_COLUMNS = ["created_at", "profile"]


def link_keyless_rows(requests: DataFrame) -> DataFrame:
    """Return the parsed raw rows that have no key, annotated with their best keyed matches.

    ``agreements`` is the number of matching fields among agency, type, descriptor, ZIP code and
    address; null and empty values never match. ``best_keys`` counts the best matches' distinct
    keys. If there is exactly one, ``outcome`` is ``recovered`` and ``recovered_key`` holds it;
    otherwise ``outcome`` is ``unmatched`` or ``ambiguous``.
    """
    match_cols = [blank_to_null(col(name)) for name in _EXACT_MATCH_COLUMNS]
    address = normal_address(col("incident_address"))
    with_profile = requests.withColumn("profile", array(*match_cols, address))
    keyless = materialize(where_parsed(with_profile, "unique_key IS NULL"))
    keyless_timestamps = broadcast_if_small(keyless.select("created_at").distinct())
    keyed = filter_keyed(with_profile).join(
        keyless_timestamps, "created_at", "left_semi"
    )
    candidates = materialize(keyed.select("unique_key", *_PROFILE_COLUMNS).distinct())
    best_matches = _find_best_matches(
        keyless.select(_PROFILE_COLUMNS).distinct(), candidates
    )
    outcome_expr = "CASE keys WHEN 1 THEN 'recovered' ELSE nvl2(keys, 'ambiguous', 'unmatched') END"
    return keyless.join(best_matches, _PROFILE_COLUMNS, "left").selectExpr(
        *requests.columns,
        "agreements",
        "coalesce(keys, 0) AS best_keys",
        f"{outcome_expr} AS outcome",
        "if(keys = 1, first_key, NULL) AS recovered_key",
    )


def _explode_signatures(profiles: DataFrame) -> DataFrame:
    """Return one row per null-free ``signature``, with the omitted field set to an empty string."""
    signature_expr = (
        "transform(profile, (value, index) -> if(index = left_out, '', value))"
    )
    return (
        profiles.withColumn(
            "left_out", explode(sequence(lit(0), lit(_NUM_MATCH_FIELDS)))
        )
        .withColumn("signature", expr(signature_expr))
        .filter(size(array_compact("signature")) == _NUM_MATCH_FIELDS)
    )


def _find_best_matches(keyless_profiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each matched profile's highest ``agreements``, with its key count and lowest key."""
    # Except on a full match, a single-profile key shares at most one signature with a row, so its
    # counts can be summed. The few multi-profile keys are grouped by key to avoid double counting.
    profile_counts = candidates.groupBy("created_at", "unique_key").count()
    signature_counts = (
        _explode_signatures(
            candidates.join(profile_counts, ["created_at", "unique_key"])
        )
        .groupBy(
            "created_at",
            "signature",
            expr("if(count > 1, unique_key, NULL) AS own_key"),
        )
        .agg(count("*").alias("keys"), F.min("unique_key").alias("first_key"))
    )
    agreements = expr(
        f"{_NUM_MATCH_FIELDS} - int(left_out < {_NUM_MATCH_FIELDS}) AS agreements"
    )
    first_key = F.min("first_key").alias("first_key")
    return (
        _explode_signatures(keyless_profiles)
        .join(signature_counts, ["created_at", "signature"])
        .groupBy(*_PROFILE_COLUMNS, agreements, "own_key")
        .agg(expr("if(own_key IS NULL, sum(keys), 1) AS keys"), first_key)
        .groupBy(*_PROFILE_COLUMNS, "agreements")
        .agg(F.sum("keys").alias("keys"), first_key)
        .groupBy(_PROFILE_COLUMNS)
        .agg(F.max(struct("agreements", "keys", "first_key")).alias("best"))
        .select(*_PROFILE_COLUMNS, "best.*")
    )

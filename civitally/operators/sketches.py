"""Approximate aggregations and membership tests using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from civitally.functions.times import month_start
from civitally.operators.requests import (
    filter_dated,
    filter_keyed,
    filter_timed,
    with_address,
    with_clean_borough,
)
from civitally.operators.service_levels import REPORTED_PERCENTILES

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 6
_BLOOM_WORDS_PER_ROW = 1024


def address_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of addresses per borough and month."""
    return (
        with_clean_borough(filter_dated(with_address(requests)))
        .groupBy("borough", month_start("created_date").alias("month"))
        .agg(
            count("*").alias("requests_count"),
            hll_sketch_agg("address", _HLL_PRECISION).alias("addresses"),
        )
    )


def distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct addresses per borough by month, by year and overall."""
    periods = "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period"
    return (
        sketches.selectExpr("*", periods)
        .groupBy("borough", "period")
        .agg(
            F.sum("requests_count").alias("requests_count"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("distinct_addresses"),
        )
    )


def approx_response_quantiles(
    requests: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate median and tail response times per month and type, within ``rank_error`` in rank."""
    quantiles = percentile_approx(
        "response_time_hours", list(REPORTED_PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        filter_timed(requests)
        .groupBy(month_start("created_date").alias("month"), "complaint_type")
        .agg(
            count("*").alias("timed_requests"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(REPORTED_PERCENTILES)
            ],
        )
    )


def heavy_addresses(requests: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find addresses estimated to account for at least ``min_share`` of requests with an address.

    Each task builds a fixed-size frequent-items sketch, whose count error is less than a sixth
    of ``min_share`` of the total. Only the sketches are shuffled.
    """
    top_k = int(2 / min_share)
    max_tracked = int(18 / min_share)
    return (
        with_address(requests)
        .selectExpr(
            f"approx_top_k(address, {top_k}, {max_tracked}) AS frequent",
            "count(*) AS total_requests",
        )
        .selectExpr(
            "inline(frequent) AS (address, estimated_requests)", "total_requests"
        )
        .filter(col("estimated_requests") >= col("total_requests") * min_share)
    )


def _bloom_filter_position(num_filter_rows: int) -> dict[str, Column]:
    """Return the ``filter_row``, ``word`` and ``mask`` that locate a key in the Bloom filter."""
    bit_masks = [
        f"shiftleft(1L, int(shiftright(xxhash64(unique_key, 'mask'), {6 * n}) & 63))"
        for n in range(_BLOOM_BITS_PER_KEY)
    ]
    return {
        "filter_row": expr(f"pmod(xxhash64(unique_key, 'row'), {num_filter_rows})"),
        "word": expr(
            f"int(pmod(xxhash64(unique_key, 'word'), {_BLOOM_WORDS_PER_ROW}))"
        ),
        "mask": expr(" | ".join(bit_masks)),
    }


def key_filter(requests: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the request keys, using two bytes per request.

    The filter is a table of 8 KiB rows, so it is built and probed by ordinary shuffles and never
    has to fit on one machine.
    """
    num_filter_rows = (
        requests.count() // (_BLOOM_KEYS_PER_WORD * _BLOOM_WORDS_PER_ROW) + 1
    )
    position_columns = _bloom_filter_position(num_filter_rows)
    empty_filter = requests.sparkSession.range(num_filter_rows).selectExpr(
        "id AS filter_row",
        f"explode(sequence(0, {_BLOOM_WORDS_PER_ROW - 1})) AS word",
        "0L AS mask",
    )
    return (
        filter_keyed(requests)
        .withColumns(position_columns)
        .select(*position_columns)
        .unionByName(empty_filter)
        .groupBy("filter_row", "word")
        .agg(bit_or("mask").alias("bits"))
        .groupBy("filter_row")
        .agg(expr("sort_array(collect_list((word, bits))).bits AS words"))
    )


def probe_bloom_filter(arrivals: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each delivered key against the Bloom filter. ``maybe_known`` has no false negatives."""
    return (
        filter_keyed(arrivals)
        .groupBy("unique_key")
        .agg(count("*").alias("deliveries"))
        .withColumns(_bloom_filter_position(bloom_filter.count()))
        .join(bloom_filter, "filter_row")
        .selectExpr(
            "unique_key", "deliveries", "(words[word] & mask) = mask AS maybe_known"
        )
    )

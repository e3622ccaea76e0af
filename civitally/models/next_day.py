"""Next-day volume forecasts for each series from lag and calendar features.

A single linear model learns a correction to the seasonal naive forecast (the count a week earlier).
All features are in units of requests, so high- and low-volume series can share coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from civitally.operators.marts import calendar_features

FEATURES = {
    "yesterday": "yesterday - week_ago",
    "week_mean": "week_mean - week_ago",
    "month_mean": "month_mean - week_ago",
    "overall_mean": "overall_mean - week_ago",
    "recent_weekday_mean": "recent_weekday_mean - week_ago",
    "overall_weekday_mean": "overall_weekday_mean - week_ago",
    "weekend": "if(is_weekend, month_mean, 0)",
    **{f"weekday_{day}": f"if(dow_iso = {day}, month_mean, 0)" for day in range(1, 7)},
    **{
        f"month_{month}": f"if(month_num = {month}, month_mean, 0)"
        for month in range(2, 13)
    },
}

# A coefficient's ridge penalty is this fraction of its feature's variance, plus one row's average
# squared feature value. The second term regularises small samples and fades as the row count grows.
_RIDGE = 0.01


def lag_features(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``features`` to a gap-free daily series, using only counts from before each row's day."""
    series_window = f"PARTITION BY {', '.join(keys)} ORDER BY day"
    weekday_window = f"PARTITION BY {', '.join(keys)}, dow_iso ORDER BY day"

    def trailing_mean_sql(window: str, lookback: int | str) -> str:
        frame = f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        return f"coalesce(avg(requests_count) OVER ({window} {frame}), 0)"

    return (
        calendar_features(series, "day")
        .selectExpr(
            "*",
            f"row_number() OVER ({series_window}) > 7 AS has_a_week",
            f"lag(requests_count, 1, 0) OVER ({series_window}) AS yesterday",
            f"lag(requests_count, 7, 0) OVER ({series_window}) AS week_ago",
            f"{trailing_mean_sql(series_window, 7)} AS week_mean",
            f"{trailing_mean_sql(series_window, 28)} AS month_mean",
            f"{trailing_mean_sql(series_window, 'UNBOUNDED')} AS overall_mean",
            f"{trailing_mean_sql(weekday_window, 8)} AS recent_weekday_mean",
            f"{trailing_mean_sql(weekday_window, 'UNBOUNDED')} AS overall_weekday_mean",
        )
        .withColumn("features", expr(f"array({', '.join(FEATURES.values())})"))
    )


def fit_next_day(features_df: DataFrame) -> DataFrame:
    """Fit a ridge regression and return one row with ``feature_names`` and ``coefficients``.

    Spark aggregates the normal equations and the driver solves them. Rows are weighted by the
    inverse of their historical mean, since the variance of a count grows with its mean. With no
    training rows, all coefficients are zero and the model reduces to the seasonal naive forecast.
    """
    terms = "concat(array(1D, requests_count - week_ago), features) AS terms"
    sums = (
        features_df.filter("has_a_week")
        .selectExpr(terms, "1 / (1 + overall_mean) AS weight")
        .mapInArrow(_weighted_products, "cell bigint, total double, rows bigint")
        .groupBy("cell")
        .sum("total", "rows")
        .collect()
    )
    coefficients = [0.0] * len(FEATURES)
    if sums:
        _, totals, row_counts = np.array(sorted(sums)).T
        gram = totals.reshape(len(FEATURES) + 2, -1)
        sum_sq = gram.diagonal()[2:]
        penalty = (
            _RIDGE * (sum_sq - gram[0, 2:] ** 2 / gram[0, 0]) + sum_sq / row_counts[0]
        )
        solution = np.linalg.lstsq(gram[2:, 2:] + np.diag(penalty), gram[1, 2:])
        coefficients = solution[0].tolist()
    return features_df.sparkSession.range(1, numPartitions=1).select(
        lit(list(FEATURES)).alias("feature_names"),
        lit(coefficients).alias("coefficients"),
    )


def _weighted_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened, weighted Gram matrix of ``terms`` and the row count for each batch."""
    for batch in batches:
        terms = batch["terms"].flatten().to_numpy().reshape(len(batch), -1)
        totals = (terms.T * batch["weight"].to_numpy() @ terms).ravel()
        row_counts = np.full(len(totals), len(batch))
        yield pa.record_batch(
            {"cell": np.arange(len(totals)), "total": totals, "rows": row_counts}
        )


def predict_next_day(
    features_df: DataFrame, model: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the actual count and the one-day-ahead prediction for each row."""
    correction = "aggregate(zip_with(features, coefficients, (f, c) -> f * c), 0D, (a, b) -> a + b)"
    return features_df.withColumn(
        "coefficients", model.select("coefficients").scalar()
    ).selectExpr(
        *keys,
        "day AS target_date",
        "requests_count AS actual_requests",
        f"greatest(week_ago + {correction}, 0) AS predicted_requests",
    )

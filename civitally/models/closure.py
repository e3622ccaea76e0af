"""Response-time and late-risk models based on the features available when a request is filed.

All features are categorical, with many rare values, so both models use hierarchical shrinkage.
They store an estimate per segment at several levels of granularity. A prediction starts from the
overall estimate and blends in each finer segment, weighted by its number of training rows. Null
and unseen values fall back to a coarser level.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    expm1,
    expr,
    floor,
    lit,
    log1p,
)

from civitally.models.backtest import HOLDOUT_DAYS
from civitally.operators.joins import broadcast_if_small
from civitally.operators.lateness import LATE_DAYS, is_late
from civitally.operators.requests import filter_dated
from civitally.operators.series import date_span
from civitally.storage.scratch import materialize

# SQL for the features available at filing time. Only the baselines use unnormalised values.
_FEATURES = {
    "exact_agency": "agency",
    "exact_type": "complaint_type",
    "office": "upper(trim(agency))",
    "subject": "upper(trim(complaint_type))",
    "area": "upper(substring_index(borough, ' ', -1))",
    "weekend": "string(weekday(created_date) >= 5)",
}
_BINS_PER_UNIT = 50


class SegmentLevel(NamedTuple):
    """One level of the segment hierarchy.

    ``prior_rows`` is the row count at which a segment has the same weight as its parent.
    """

    name: str
    features: tuple[str, ...] = ()
    prior_rows: float = 0.0


class TrainTestSplit(NamedTuple):
    """A training set and a later holdout set for evaluation."""

    training: DataFrame
    holdout: DataFrame


_OVERALL = SegmentLevel("overall")

RESPONSE_LEVELS = (
    _OVERALL,
    SegmentLevel("agency", ("office",), 1),
    SegmentLevel("type", ("subject",), 2),
    SegmentLevel("type_and_setting", ("subject", "office", "area", "weekend"), 40),
)
RESPONSE_BASELINE = (_OVERALL, SegmentLevel("exact_type", ("exact_type",)))

RISK_LEVELS = (
    _OVERALL,
    SegmentLevel("agency", ("office",), 2),
    SegmentLevel("agency_and_type", ("office", "subject"), 20),
    SegmentLevel("type_and_setting", ("office", "subject", "area", "weekend"), 100),
)
RISK_BASELINE = (_OVERALL, SegmentLevel("exact_agency", ("exact_agency",)))


def _with_features(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    )


def _segment_key(level: SegmentLevel) -> Column:
    return array(lit(level.name), *level.features)


def fit_segments(
    training: DataFrame,
    levels: Sequence[SegmentLevel],
    target: Column,
    estimate_sql: str,
) -> DataFrame:
    """Compute the ``training_rows`` count and the target ``estimate`` for each segment.

    Rows are pre-aggregated into a histogram per feature combination, so only the bins are exploded
    across levels. ``estimate_sql`` is a SQL aggregate over a segment's bins, each of which has a
    ``value`` and a frequency, ``copies``.
    """
    histogram = (
        _with_features(training)
        .withColumn("value", target)
        .groupBy(*_FEATURES, floor(col("value") * _BINS_PER_UNIT).alias("bin"))
        .agg(F.min("value").alias("value"), count("*").alias("copies"))
    )
    return (
        histogram.withColumn(
            "segment", explode(array(*map(_segment_key, dict.fromkeys(levels))))
        )
        .groupBy("segment", "bin")
        .agg(F.min("value").alias("value"), F.sum("copies").alias("copies"))
        .groupBy("segment")
        .agg(
            F.sum("copies").alias("training_rows"), expr(estimate_sql).alias("estimate")
        )
    )


def predict_segments(
    rows: DataFrame, model: DataFrame, **outputs: Sequence[SegmentLevel]
) -> DataFrame:
    """Add one prediction column per keyword argument by blending the estimates of its levels.

    Each sequence must start with the overall level. Predictions are null only for an empty model.
    """
    rows = _with_features(rows)
    model = broadcast_if_small(model)
    for name, (overall, *levels) in outputs.items():
        prior = (
            model.filter(col("segment") == _segment_key(overall))
            .select("estimate")
            .scalar()
        )
        rows = rows.withColumn(name, prior)
        for level in levels:
            weight = f"training_rows / (training_rows + {float(level.prior_rows)}D)"
            blend = f"coalesce({name} + (estimate - {name}) * {weight}, {name})"
            rows = (
                rows.join(model, _segment_key(level) == col("segment"), "left")
                .withColumn(name, expr(blend))
                .drop(*model.columns)
            )
    return rows.drop(*_FEATURES)


def _prepare_requests(requests: DataFrame) -> tuple[DataFrame, Column]:
    """Return the materialized model inputs of dated requests, and the latest creation date."""
    df = materialize(
        filter_dated(requests).select(
            "unique_key_str",
            "agency",
            "complaint_type",
            "borough",
            "created_at",
            "created_date",
            "closed_date",
            col("response_time_hours").alias("actual_hours"),
        )
    )
    return df, date_span(df, "created_date").last


def response_time_split(
    requests: DataFrame, days: int = HOLDOUT_DAYS
) -> TrainTestSplit:
    """Hold out requests filed in the last ``days`` days, and train on those closed before then."""
    df, last_date = _prepare_requests(requests)
    start = date_sub(last_date, days - 1)
    training = df.filter((col("closed_date") < start) & (col("actual_hours") >= 0))
    return TrainTestSplit(training, df.filter(col("created_date") >= start))


def fit_response_time(training: DataFrame) -> DataFrame:
    """Estimate each segment's median of ln(1 + hours), which is robust to decade-long outliers."""
    levels = [*RESPONSE_LEVELS, *RESPONSE_BASELINE]
    return fit_segments(
        training, levels, log1p("actual_hours"), "percentile(value, 0.5, copies)"
    )


def predict_response_time(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` and ``baseline_hours``, the median for the row's complaint type."""
    outputs = {"predicted_hours": RESPONSE_LEVELS, "baseline_hours": RESPONSE_BASELINE}
    return predict_segments(rows, model, **outputs).withColumns(
        {name: F.abs(expm1(name)) for name in outputs}
    )


def response_time_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ln(1 + hours) for the model and the baseline."""
    return predictions.filter("actual_hours >= 0").selectExpr(
        "count(*) AS scored_rows",
        "avg(abs(log1p(predicted_hours) - log1p(actual_hours))) AS model_error",
        "avg(abs(log1p(baseline_hours) - log1p(actual_hours))) AS baseline_error",
    )


def late_risk_split(requests: DataFrame, days: int = HOLDOUT_DAYS) -> TrainTestSplit:
    """Add the ``is_late`` label and split requests by creation date.

    The holdout ends early enough for all its labels to be known. To avoid leakage, training ends a
    week before the holdout starts, so its labels were known by then.
    """
    df, last_date = _prepare_requests(requests)
    valid_requests = df.filter("coalesce(actual_hours >= 0, true)")
    labelled = valid_requests.withColumn("is_late", is_late(col("actual_hours")))
    end = date_sub(last_date, LATE_DAYS + 1)
    start = date_sub(end, days - 1)
    created_date = col("created_date")
    return TrainTestSplit(
        labelled.filter(created_date < date_sub(start, LATE_DAYS)),
        labelled.filter(created_date.between(start, end)),
    )


def fit_late_risk(training: DataFrame) -> DataFrame:
    """Compute the fraction of late requests in each segment."""
    levels = [*RISK_LEVELS, *RISK_BASELINE]
    late_rate_sql = "sum(value * copies) / sum(copies)"
    return fit_segments(training, levels, col("is_late").cast("int"), late_rate_sql)


def predict_late_risk(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``late_probability`` and ``baseline_probability``, the late rate of the row's agency."""
    return predict_segments(
        rows, model, late_probability=RISK_LEVELS, baseline_probability=RISK_BASELINE
    )


def late_risk_errors(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score for the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS scored_rows",
        "avg(pow(late_probability - int(is_late), 2)) AS model_error",
        "avg(pow(baseline_probability - int(is_late), 2)) AS baseline_error",
    )

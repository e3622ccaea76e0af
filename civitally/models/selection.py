"""Per-series forecast model selection using time series cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, date_sub, expr, lit, when

from civitally.functions.text import case_when
from civitally.models.backtest import rolling_origin_backtest
from civitally.models.forecast import (
    FORECAST_DAYS,
    PLAIN_TREND_SPEC,
    PRODUCTION_SPEC,
    ModelSpec,
    forecast_fit,
)
from civitally.operators.joins import join_null_safe
from civitally.operators.series import date_span

CANDIDATE_SPECS = (
    PRODUCTION_SPEC,
    PLAIN_TREND_SPEC,
    ModelSpec("quickly_anchored_trend", recent_weeks=3),
    ModelSpec("half_year_trend", history_weeks=26, recent_weeks=8),
    ModelSpec("anchored_weekday_mean", trend=False, recent_weeks=8),
    ModelSpec("weekday_mean", trend=False),
    ModelSpec("quarter_weekday_mean", trend=False, history_weeks=13),
    ModelSpec("month_weekday_mean", trend=False, history_weeks=4),
)


def select_model_specs(
    counts: DataFrame,
    keys: Sequence[str],
    current_specs: DataFrame,
    candidates: Sequence[ModelSpec] = CANDIDATE_SPECS,
    holdout_folds: int = 4,
    min_improvement: float = 0.02,
) -> DataFrame:
    """Return the selected model spec per series as ``design_name``, with its validation metrics.

    The challenger is the candidate with the lowest MAE on the older (tuning) folds. It is promoted
    only if it also beats the incumbent by the fraction ``min_improvement`` on the latest folds,
    which are held out from tuning. ``current_specs`` lists the incumbents by ``design_name``; other
    series default to the production spec. Series too short to validate keep their incumbent.
    """
    backtest = rolling_origin_backtest(counts, keys, candidates, min_days=28)
    holdout_start = date_sub(date_span(counts).last, holdout_folds * FORECAST_DAYS)
    is_holdout = col("origin_date") >= holdout_start
    abs_error = expr("abs(predicted_requests - actual_requests)")
    # Round to nine decimals so that floating-point summation order cannot break ties.
    scores = backtest.groupBy(*keys, "design_name").agg(
        F.round(avg(when(~is_holdout, abs_error)), 9).alias("tuning_mae"),
        F.round(avg(when(is_holdout, abs_error)), 9).alias("confirming_mae"),
    )
    incumbents = join_null_safe(
        counts.select(*keys).distinct(), current_specs, keys, "left"
    ).select(
        *keys, coalesce("design_name", lit(PRODUCTION_SPEC.name)).alias("incumbent")
    )
    sort_key = "(tuning_mae, design_name <> incumbent, design_name, confirming_mae)"
    return (
        join_null_safe(incumbents, scores, keys, "left")
        .groupBy(*keys, "incumbent")
        .agg(
            expr(f"min({sort_key}) FILTER (WHERE tuning_mae IS NOT NULL) AS best"),
            expr(
                "max(confirming_mae) FILTER (WHERE design_name = incumbent) AS incumbent_mae"
            ),
        )
        .selectExpr(
            *keys,
            "incumbent",
            "best.design_name AS challenger",
            "best.tuning_mae",
            "incumbent_mae",
            "best.confirming_mae AS challenger_mae",
            f"coalesce(best.confirming_mae < incumbent_mae * {1 - min_improvement}, false) AS promoted",
        )
        .withColumn("design_name", expr("if(promoted, challenger, incumbent)"))
    )


def fit_selected(
    counts: DataFrame,
    keys: Sequence[str],
    current_specs: DataFrame,
    candidates: Sequence[ModelSpec] = CANDIDATE_SPECS,
) -> DataFrame:
    """Fit each series on its full history using its model spec from ``current_specs``."""
    spec_col = case_when(
        [(col("design_name") == spec.name, spec.column()) for spec in candidates],
        PRODUCTION_SPEC.column(),
    )
    counts_with_spec = join_null_safe(
        counts, current_specs.select(*keys, "design_name"), keys, "left"
    )
    return forecast_fit(counts_with_spec, "day", "requests_count", keys, spec_col)

"""Year-ahead monthly volume forecasts based on each series' yearly seasonality.

Each series is fitted with a Poisson regression on a trend, the weekday and two yearly harmonics. A
ridge penalty shrinks sparse series towards their mean. The trend is held flat after the last date:
extrapolating it for a year would turn every recent level shift into runaway growth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, explode, expr

from civitally.functions.times import month_start
from civitally.operators.series import date_span, fill_calendar

_YEAR_DAYS = 365.25

# With under a year of history, seasonality is confounded with trend, so its terms are zeroed.
_REGRESSION_TERMS = (
    "1",
    f"least(datediff(day, last_date), 0) / {_YEAR_DAYS}D",
    *[f"weekday(day) = {weekday}" for weekday in range(7)],
    *[
        f"if(has_a_year, {trig_fn}(unix_date(day) * {harmonic * math.tau / _YEAR_DAYS}D), 0)"
        for harmonic in (1, 2)
        for trig_fn in ("sin", "cos")
    ],
)

# Ridge penalty: the precision of a zero-mean prior on each coefficient except the intercept.
_PENALTY = np.diag([0.0] + [25.0] * (len(_REGRESSION_TERMS) - 1))


def _regression_terms() -> Column:
    return expr(f"array({', '.join(f'double({term})' for term in _REGRESSION_TERMS)})")


def _fit_poisson_coefficients(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Maximise the penalised Poisson likelihood by Newton's method, damped to limit overshoot."""
    coefficients = np.zeros(terms.shape[1])
    coefficients[0] = math.log(counts.mean())
    for _ in range(200):
        expected = np.exp(terms @ coefficients)
        gradient = terms.T @ (counts - expected) - _PENALTY @ coefficients
        step = np.linalg.solve(terms.T * expected @ terms + _PENALTY, gradient)
        max_change = np.abs(terms @ step).max()
        coefficients += step / max(1.0, max_change)
        if max_change < 1e-9:
            break
    return coefficients


def fit_seasonal_models(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one model row per series of daily counts, skipping days with no rows in any series."""
    span = date_span(counts)
    model_cols = [*keys, "last_date", "has_a_year"]
    series = (
        fill_calendar(counts, keys, span)
        .join(counts.select("day").distinct(), "day", "left_semi")
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, *keys)
        .withColumn("last_date", span.last)
        .withColumn("has_a_year", datediff(span.last, span.first) >= 364)
        .withColumn("terms", _regression_terms())
    )

    def fit_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        terms = np.stack(table["terms"].to_numpy())
        coefs = _fit_poisson_coefficients(terms, table["requests_count"].to_numpy())
        return (
            table.select(model_cols)
            .slice(0, 1)
            .append_column("coefficients", pa.array([coefs]))
        )

    schema = f"{series.select(model_cols).schema.toNullable().toDDL()}, coefficients array<double>"
    return series.groupBy(*keys).applyInArrow(fit_series, schema)


def monthly_outlook(
    models: DataFrame, keys: Sequence[str], months: int = 12
) -> DataFrame:
    """Each series' ``predicted_requests`` for the calendar months after its model's last date.

    The ``method`` is ``seasonal``, or ``level_only`` where the history is shorter than a year.
    """
    days = (
        f"sequence(last_day(last_date) + 1, last_day(add_months(last_date, {months})))"
    )
    log_rate = (
        "aggregate(zip_with(terms, coefficients, (t, c) -> t * c), 0D, (a, b) -> a + b)"
    )
    return (
        models.withColumn("day", explode(expr(days)))
        .withColumn("terms", _regression_terms())
        .withColumn("method", expr("if(has_a_year, 'seasonal', 'level_only')"))
        .groupBy(*keys, month_start("day").alias("month"), "method")
        .agg(expr(f"sum(exp({log_rate})) AS predicted_requests"))
    )

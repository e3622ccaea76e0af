"""Rolling-origin refits of the forecast model for each series.

A fit needs only per-weekday sums, so all fits of a series are derived from its prefix sums. The
cost is proportional to the observed days, regardless of the number or spacing of origins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.models.forecast import ModelSpec, models_from_sums

_FIT_SCHEMA = """
    last_date date, settings struct<name string, trend boolean>,
    weekdays array<struct<
        weekday int, n double, mean_t double, mean_y double, sxx double, sxy double, syy double,
        recent_n bigint, recent_t double, recent_y double>>
"""
_WEEKDAY_OF_DAY_0 = dt.date(1970, 1, 1).weekday()


def rolling_fits(
    counts: DataFrame,
    keys: Sequence[str],
    specs: Sequence[ModelSpec],
    end: Column,
    step_days: int,
) -> DataFrame:
    """Fit one model per series, spec and origin (``last_date``), using no data after the origin.

    Origins step back from ``end`` by ``step_days``. A series is fitted only at origins with an
    observation in the following step. Series length is bounded by the date range, so each series
    is processed in a single task.
    """
    fit_schema = StructType.fromDDL(_FIT_SCHEMA)
    arrow_schema = to_arrow_schema(fit_schema)

    def refit(series: pa.Table) -> pa.Table:
        series = series.sort_by("t")
        t = series["t"].to_numpy()
        y = series["y"].to_numpy()
        weekday = (t + _WEEKDAY_OF_DAY_0) % 7
        weekdays = [
            _RunningSums(w, t[weekday == w], y[weekday == w])
            for w in np.unique(weekday)
        ]
        rows = []
        for origin in np.unique(series["origin"].to_numpy()).tolist():
            n_observed = np.searchsorted(t, origin, "right")
            for spec in specs if n_observed else ():
                weeks = spec.recent_weeks
                recent_start = (
                    t[max(n_observed - 7 * weeks, 0)] if weeks else origin + 1
                )
                sums = [
                    stats.up_to(origin, spec.history_weeks, recent_start)
                    for stats in weekdays
                ]
                rows.append((origin, (spec.name, spec.trend), list(filter(None, sums))))
        fit_table = pa.Table.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))
        key_table = series.select(keys).take(np.zeros(len(rows), int))
        return pa.table(
            [*key_table.columns, *fit_table.columns], [*keys, *arrow_schema.names]
        )

    day = unix_date("day")
    origin = day - step_days + pmod(unix_date(end) - day, step_days)
    daily = counts.withColumns(
        {"t": day, "y": expr("double(requests_count)"), "origin": origin}
    )
    schema = StructType([*counts.select(*keys).schema.toNullable(), *fit_schema])
    sums = (
        daily.select(*keys, "t", "y", "origin")
        .groupBy(*keys)
        .applyInArrow(refit, schema)
    )
    return models_from_sums(sums, keys)


class _RunningSums:
    """Prefix sums of one weekday's days ``t`` and counts ``y``, relative to their first values."""

    def __init__(self, weekday: int, t: np.ndarray, y: np.ndarray) -> None:
        self._weekday = weekday
        self._t = t
        self._first = np.array([t[0], y[0]])
        u, v = t - self._first[0], y - self._first[1]
        terms = np.column_stack([u, v, u * u, u * v, v * v])
        self._sums = np.vstack([np.zeros(5), terms.cumsum(axis=0)])

    def up_to(
        self, origin: int, max_days: int | None, recent_start: int
    ) -> tuple | None:
        """Return regression statistics for the latest days up to ``origin``, or None if empty."""
        if not (end := np.searchsorted(self._t, origin, "right")):
            return None
        n = min(end, max_days or end)
        u, v, uu, uv, vv = self._sums[end] - self._sums[end - n]
        centred_sums = uu - u * u / n, uv - u * v / n, vv - v * v / n
        recent_n = min(end - np.searchsorted(self._t, recent_start), n)
        recent_means = self._means(end, recent_n) if recent_n else (None, None)
        return (
            self._weekday,
            float(n),
            *self._means(end, n),
            *centred_sums,
            recent_n,
            *recent_means,
        )

    def _means(self, end: int, count: int) -> np.ndarray:
        return self._first + (self._sums[end, :2] - self._sums[end - count, :2]) / count

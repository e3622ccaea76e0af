"""Reports on request volume by time period and complaint type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import demand
from civitally.queries.sql_terms import HISTORY, mean_hours
from civitally.sources.dataset import read_requests


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly requests, closures and request-weighted response times, with subtotals."""
    return demand.monthly_rollup(read_requests(spark, data_dir))


MONTHLY_ROLLUP_SQL = f"""
    WITH {HISTORY}
    SELECT (3 - grouping(month) - grouping(clean_borough) - grouping(complaint_type))::INT AS level,
        month, clean_borough AS borough, complaint_type, count(*) AS requests_count,
        count(closed_at) AS closed_count, {mean_hours("seconds")} AS avg_response_hours
    FROM dated GROUP BY ROLLUP (month, clean_borough, complaint_type) HAVING count(*) > 0"""


def top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five complaint types per borough and month."""
    return demand.top_complaints(read_requests(spark, data_dir))


TOP_COMPLAINTS_SQL = f"""
    WITH {HISTORY},
    ranked AS (
        SELECT month, clean_borough AS borough,
            (row_number() OVER (w ORDER BY count(*) DESC, complaint_type))::INT AS type_rank,
            complaint_type, count(*) AS requests_count, count(*) / sum(count(*)) OVER w AS share
        FROM dated WHERE complaint_type IS NOT NULL GROUP BY month, clean_borough, complaint_type
        WINDOW w AS (PARTITION BY month, clean_borough))
    SELECT now.*, past.type_rank AS previous_rank
    FROM ranked now LEFT JOIN ranked past ON past.month = now.month - INTERVAL 1 MONTH
        AND past.borough IS NOT DISTINCT FROM now.borough
        AND past.complaint_type = now.complaint_type
    WHERE now.type_rank <= 5"""


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per borough with 7- and 28-day rolling means and a year-to-date total."""
    return demand.rolling_demand(read_requests(spark, data_dir))


ROLLING_DEMAND_SQL = f"""
    WITH {HISTORY},
    grid AS (
        SELECT b.clean_borough AS borough, day AS metric_date, count(created_at) AS requests_count
        FROM (SELECT DISTINCT clean_borough FROM dated) b CROSS JOIN calendar
        LEFT JOIN dated d ON d.clean_borough IS NOT DISTINCT FROM b.clean_borough
            AND created_date = day
        GROUP BY 1, 2)
    SELECT grid.*,
        if(metric_date - 6 >= first_day, avg(requests_count) OVER (w ROWS 6 PRECEDING), NULL)
            AS mean_7d,
        if(metric_date - 27 >= first_day, avg(requests_count) OVER (w ROWS 27 PRECEDING), NULL)
            AS mean_28d,
        (sum(requests_count) OVER (PARTITION BY borough, year(metric_date) ORDER BY metric_date))
            ::BIGINT AS year_to_date
    FROM grid, span WINDOW w AS (PARTITION BY borough ORDER BY metric_date)"""


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in monthly volume per complaint type."""
    return demand.year_over_year_change(read_requests(spark, data_dir))


YEAR_OVER_YEAR_CHANGE_SQL = f"""
    WITH {HISTORY},
    now AS (SELECT month, complaint_type, count(*) AS n FROM dated GROUP BY ALL),
    past AS (SELECT (month + INTERVAL 1 YEAR)::DATE AS month, complaint_type, n FROM now),
    paired AS (
        SELECT coalesce(now.month, past.month) AS month,
            coalesce(now.complaint_type, past.complaint_type) AS complaint_type,
            coalesce(now.n, 0) AS requests_count, coalesce(past.n, 0) AS prior_count,
            100 * (requests_count - past.n) / past.n AS change_percent
        FROM now FULL JOIN past ON now.month = past.month
            AND now.complaint_type IS NOT DISTINCT FROM past.complaint_type)
    FROM paired
    WHERE month BETWEEN (SELECT min(month) FROM past) AND (SELECT max(month) FROM now)"""


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's requests by hour of day and weekday, for shift planning."""
    return demand.hour_weekday_profile(read_requests(spark, data_dir))


_WEEKDAY_COUNT_EXPRS = ", ".join(
    f"""count(*) FILTER (hour(created_at) = hour_of_day AND dayname(created_at) ILIKE '{name}%')
        AS {name}"""
    for name in demand.WEEKDAY_NAMES
)

HOUR_WEEKDAY_PROFILE_SQL = f"""
    WITH {HISTORY}
    SELECT agency, hour_of_day::INT AS hour_of_day, {_WEEKDAY_COUNT_EXPRS}
    FROM dated, range(24) clock(hour_of_day) GROUP BY agency, hour_of_day"""


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a complaint type's volume far exceeds its baseline, e.g. during storms."""
    return demand.demand_spikes(read_requests(spark, data_dir))


DEMAND_SPIKES_SQL = f"""
    WITH {HISTORY},
    counts AS (SELECT created_date AS day, complaint_type, count(*) AS n FROM dated GROUP BY ALL),
    lookups AS (
        SELECT counts.*, day - 7 * weeks::INT AS earlier FROM counts, span, range(1, 9) r(weeks)
        WHERE day >= first_day + 56),
    compared AS (
        SELECT now.day AS metric_date, now.complaint_type, now.n AS requests_count,
            median(coalesce(past.n, 0)) AS baseline
        FROM lookups now LEFT JOIN counts past ON past.day = earlier
            AND past.complaint_type IS NOT DISTINCT FROM now.complaint_type
        GROUP BY ALL)
    SELECT *, (requests_count - baseline) / sqrt(baseline + 1) AS score FROM compared
    WHERE score >= 3"""


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained, non-seasonal volume shifts per complaint type, with their change points."""
    return demand.demand_shifts(read_requests(spark, data_dir))


DEMAND_SHIFTS_SQL = f"""
    WITH {HISTORY},
    counts AS (
        SELECT [complaint_type] AS series, created_date AS day, count(*) AS n FROM dated
        GROUP BY ALL),
    days AS (
        SELECT series, day, coalesce(n, 0) AS own, sum(n) OVER (PARTITION BY day) AS city
        FROM (SELECT DISTINCT series FROM counts) CROSS JOIN (SELECT DISTINCT day FROM counts)
        LEFT JOIN counts USING (series, day)),
    pairs AS (
        SELECT a.series, a.day, b.own AS early, a.own AS late, b.city AS all_early,
            a.city AS all_late
        FROM days a JOIN days b ON a.series = b.series AND b.day = a.day - 364),
    years AS (
        SELECT series, day, sum(early) OVER w AS early, sum(late) OVER w AS late,
            sum(all_early) OVER w AS all_early, sum(all_late) OVER w AS all_late
        FROM (SELECT DISTINCT series FROM counts) CROSS JOIN calendar
        LEFT JOIN pairs USING (series, day)
        WINDOW w AS (PARTITION BY series ORDER BY day ROWS BETWEEN CURRENT ROW AND 363 FOLLOWING)
        QUALIFY count(pairs.late) OVER w >= 56),
    breaks AS (
        SELECT series, day AS shift_date, early / all_early AS share_before,
            late / all_late AS share_after, (early + late) / (all_early + all_late) AS share,
            round(if(early = 0, 0, early * ln(share_before / share))
                + if(late = 0, 0, late * ln(share_after / share)), 6) AS score,
            late > 1.25 * early AND share_after > 1.25 * share_before AS rose,
            early > 1.25 * late AND share_before > 1.25 * share_after AS fell
        FROM years QUALIFY row_number() OVER (PARTITION BY series ORDER BY score DESC, day) = 1),
    quarters AS (
        SELECT series, sum(early) / sum(all_early) AS earlier, sum(late) / sum(all_late) AS later
        FROM (SELECT *, ntile(4) OVER (PARTITION BY series ORDER BY day) AS part
              FROM pairs JOIN breaks USING (series) WHERE day - shift_date BETWEEN 0 AND 363)
        GROUP BY series, part)
    SELECT series[1] AS complaint_type, shift_date, share_before, share_after, score
    FROM breaks JOIN quarters USING (series) WHERE score >= 10 GROUP BY ALL
    HAVING bool_and(
        rose AND later > sqrt(1.25) * earlier OR fell AND earlier > sqrt(1.25) * later)"""

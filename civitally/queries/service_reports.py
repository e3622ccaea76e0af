"""Service-level reports on response times and request backlogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import lateness, service_levels
from civitally.queries.sql_terms import HAS_REAL_ZIP, HISTORY
from civitally.sources.dataset import read_requests


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 response times per agency, since a mean hides the tail."""
    return service_levels.response_time_percentiles(read_requests(spark, data_dir))


RESPONSE_TIME_PERCENTILES_SQL = f"""
    WITH {HISTORY}
    SELECT agency, count(*) AS timed_requests, quantile_cont(hours, 0.5) AS p50_hours,
        quantile_cont(hours, 0.9) AS p90_hours, quantile_cont(hours, 0.99) AS p99_hours,
        max(hours) AS max_hours
    FROM history WHERE hours >= 0 GROUP BY agency"""


def slow_request_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose response time exceeds Q3 + 3 * IQR for their complaint type."""
    return service_levels.slow_request_outliers(read_requests(spark, data_dir))


SLOW_REQUEST_OUTLIERS_SQL = f"""
    WITH {HISTORY},
    fenced AS (
        SELECT *, quantile_cont(seconds, 0.25) OVER w AS q1,
            quantile_cont(seconds, 0.75) OVER w AS q3, q3 + 3 * (q3 - q1) AS fence
        FROM history WHERE seconds >= 0 WINDOW w AS (PARTITION BY complaint_type))
    SELECT unique_key_str, complaint_type, created_at, hours AS response_time_hours,
        fence / 3600 AS fence_hours
    FROM fenced WHERE seconds > fence"""


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opened, closed and backlog counts for each agency."""
    return service_levels.open_backlog_daily(read_requests(spark, data_dir))


OPEN_BACKLOG_DAILY_SQL = f"""
    WITH {HISTORY}
    SELECT agency, day AS metric_date, count(*) FILTER (created_date = day) AS opened_count,
        count(*) FILTER (closed_date = day) AS closed_count,
        count(*) FILTER (created_date <= day AND coalesce(closed_date > day, true)) AS backlog
    FROM dated, calendar WHERE coalesce(seconds >= 0, true) GROUP BY agency, day"""


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's open requests by age bucket at each month end."""
    return service_levels.backlog_aging(read_requests(spark, data_dir))


BACKLOG_AGING_SQL = f"""
    WITH {HISTORY},
    waiting AS (
        SELECT month_end, agency, month_end - created_date AS age
        FROM dated, (SELECT DISTINCT last_day(day) AS month_end FROM calendar)
        WHERE created_date <= month_end AND coalesce(closed_date > month_end, true))
    SELECT month_end, agency, count(*) FILTER (age <= 6) AS age_0_6,
        count(*) FILTER (age BETWEEN 7 AND 29) AS age_7_29,
        count(*) FILTER (age BETWEEN 30 AND 89) AS age_30_89,
        count(*) FILTER (age >= 90) AS age_90_plus, max(age)::INT AS oldest_days
    FROM waiting GROUP BY month_end, agency"""


def closure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of requests closed within 1, 7 and 30 days by filing week and borough."""
    return service_levels.closure_cohorts(read_requests(spark, data_dir))


_COHORT_SHARES = ", ".join(
    f"""CASE WHEN week_start + 7 + {days} <= last_day
        THEN count(*) FILTER (hours BETWEEN 0 AND 24 * {days}) / count(*) END AS share_{days}d"""
    for days in (1, 7, 30)
)

CLOSURE_COHORTS_SQL = f"""
    WITH {HISTORY}
    SELECT week_start, clean_borough AS borough, count(*) AS requests_count, {_COHORT_SHARES}
    FROM (SELECT *, date_trunc('week', created_at)::DATE AS week_start FROM dated), span
    GROUP BY week_start, clean_borough, last_day"""


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's Kaplan-Meier time-to-closure curve, right-censoring open requests."""
    return service_levels.closure_survival(read_requests(spark, data_dir))


CLOSURE_SURVIVAL_SQL = f"""
    WITH {HISTORY},
    lives AS (
        SELECT agency, coalesce(closed_at <= cutoff, false) AS closes,
            (date_diff('second', created_at, if(closes, closed_at, cutoff)) // 86400)::INT
                AS age_days
        FROM dated, (SELECT max(created_at) AS cutoff FROM dated)
        WHERE coalesce(seconds >= 0, true)),
    ages AS (
        SELECT agency, age_days,
            (sum(count(*)) OVER (PARTITION BY agency ORDER BY age_days DESC))::BIGINT AS at_risk,
            count(*) FILTER (closes) AS closures, count(*) FILTER (NOT closes) AS censored
        FROM lives GROUP BY agency, age_days)
    SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY agency ORDER BY age_days)
        AS still_open
    FROM ages"""


def backlog_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many open requests each agency will close within 7 and 30 days."""
    return service_levels.backlog_clearance(closure_survival(spark, data_dir))


BACKLOG_CLEARANCE_SQL = f"""
    WITH curve AS MATERIALIZED ({CLOSURE_SURVIVAL_SQL}),
    chances AS (
        SELECT now.agency, now.age_days, now.censored,
            1 - product(if(later.age_days - now.age_days BETWEEN 1 AND 7,
                1 - later.closures / later.at_risk, 1)) AS in_week,
            1 - product(if(later.age_days - now.age_days BETWEEN 1 AND 30,
                1 - later.closures / later.at_risk, 1)) AS in_month
        FROM curve now JOIN curve later ON later.agency IS NOT DISTINCT FROM now.agency
        GROUP BY ALL)
    SELECT agency, sum(censored)::BIGINT AS open_requests,
        sum(censored * in_week) AS expected_closures_7d,
        sum(censored * in_month) AS expected_closures_30d
    FROM chances GROUP BY agency"""


def queue_depth_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its response time and its agency's queue depth at filing."""
    return service_levels.queue_depth_at_filing(read_requests(spark, data_dir))


QUEUE_DEPTH_AT_FILING_SQL = f"""
    WITH {HISTORY},
    waiting AS (FROM dated WHERE coalesce(seconds > 0, true)),
    events AS (
        SELECT agency, closed_at AS moment, 1 AS step, -1 AS change FROM waiting WHERE seconds > 0
        UNION ALL BY NAME SELECT *, created_at AS moment, 2 AS step, 0 AS change FROM dated
        UNION ALL BY NAME SELECT agency, created_at AS moment, 3 AS step, 1 AS change FROM waiting)
    SELECT unique_key_str, agency, created_at,
        (sum(change) OVER (PARTITION BY agency ORDER BY moment, step))::BIGINT AS queue_depth,
        hours AS response_time_hours
    FROM events QUALIFY step = 2"""


def lateness_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late requests per ZIP code with the count expected from its complaint type mix."""
    return lateness.lateness_by_zip(read_requests(spark, data_dir))


_MATURED = f"""{HISTORY},
    matured AS (
        SELECT *, coalesce(hours > 168, true)::INT AS late FROM dated, span
        WHERE created_date < last_day - 7 AND coalesce(hours >= 0, true))"""

LATENESS_BY_ZIP_SQL = f"""
    WITH {_MATURED},
    rated AS (
        SELECT *, avg(late) OVER (PARTITION BY complaint_type) AS rate FROM matured
        WHERE {HAS_REAL_ZIP})
    SELECT incident_zip, count(*) AS requests_count, sum(late)::BIGINT AS late_requests,
        sum(rate) AS expected_late,
        (late_requests - expected_late) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
    FROM rated GROUP BY incident_zip"""


def lateness_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each agency's monthly change in late share into complaint mix and pace effects."""
    return lateness.lateness_change(read_requests(spark, data_dir))


LATENESS_CHANGE_SQL = f"""
    WITH {_MATURED},
    now AS (
        SELECT [agency] AS office, month, [complaint_type] AS kind, avg(late) AS rate,
            count(*) / sum(count(*)) OVER (PARTITION BY agency, month) AS weight
        FROM matured GROUP BY agency, month, complaint_type),
    past AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM now)
    SELECT office[1] AS agency, month, sum(now.weight * now.rate) AS late_share,
        sum(past.weight * past.rate) AS prior_late_share,
        sum((coalesce(now.weight, 0) - coalesce(past.weight, 0))
            * coalesce((now.rate + past.rate) / 2, now.rate, past.rate)) AS mix_effect,
        late_share - prior_late_share - mix_effect AS pace_effect
    FROM now FULL JOIN past USING (office, month, kind) GROUP BY office, month
    HAVING count(now.rate) > 0 AND count(past.rate) > 0"""

"""Geospatial reports on requests by address, neighbourhood and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import addresses, centres, grids, proximity
from civitally.queries.sql_terms import HISTORY
from civitally.sources.dataset import read_requests, read_table


def chronic_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 addresses per borough, ranked by distinct days with a request."""
    return addresses.chronic_addresses(read_requests(spark, data_dir))


CHRONIC_ADDRESSES_SQL = f"""
    WITH {HISTORY},
    totals AS (
        SELECT clean_borough AS borough, address, count(DISTINCT created_date) AS active_days,
            count(*) AS requests_count, count(DISTINCT complaint_type) AS complaint_types,
            min(created_date) AS first_date, max(created_date) AS last_date
        FROM dated WHERE address IS NOT NULL GROUP BY clean_borough, address)
    SELECT borough, (row_number() OVER (PARTITION BY borough
            ORDER BY active_days DESC, requests_count DESC, address))::INT AS address_rank,
        * EXCLUDE (borough)
    FROM totals QUALIFY address_rank <= 20"""


def address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize complaints into episodes by address and type, so each problem counts once."""
    return addresses.address_episodes(read_requests(spark, data_dir))


ADDRESS_EPISODES_SQL = f"""
    WITH {HISTORY},
    spaced AS (
        SELECT *, created_at - lag(created_at) OVER (PARTITION BY address, complaint_type
            ORDER BY created_at) > INTERVAL 72 HOUR AS breaks
        FROM dated WHERE address IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (breaks)
            OVER (PARTITION BY address, complaint_type ORDER BY created_at) AS episode
        FROM spaced)
    SELECT address, complaint_type,
        min(created_at) AS episode_start, max(created_at) AS episode_end,
        count(*) AS requests_count, count(*) - count(closed_at) AS open_count
    FROM numbered GROUP BY address, complaint_type, episode"""


def complaint_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint type pairs that co-occur at an address in the same month, with lift."""
    return addresses.complaint_cooccurrence(read_requests(spark, data_dir))


COMPLAINT_COOCCURRENCE_SQL = f"""
    WITH {HISTORY},
    items AS (
        SELECT address, month, complaint_type,
            count(*) OVER (PARTITION BY complaint_type) AS baskets
        FROM dated WHERE address IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2, 3),
    pairs AS (
        SELECT a.complaint_type AS type_a, b.complaint_type AS type_b, count(*) AS baskets_both,
            a.baskets AS baskets_a, b.baskets AS baskets_b
        FROM items a JOIN items b USING (address, month) WHERE a.complaint_type < b.complaint_type
        GROUP BY ALL HAVING count(*) >= 2)
    SELECT *, baskets_both * (SELECT count(DISTINCT (address, month)) FROM items)
        / (baskets_a * baskets_b) AS lift
    FROM pairs"""


def recurrence_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recurrence rate within 30 days of closure, per agency and complaint type."""
    return addresses.recurrence_after_closure(read_requests(spark, data_dir))


RECURRENCE_AFTER_CLOSURE_SQL = f"""
    WITH {HISTORY},
    taken AS (FROM dated WHERE address IS NOT NULL AND complaint_type IS NOT NULL),
    waits AS (
        SELECT c.agency, c.complaint_type,
            date_diff('second', c.closed_at, f.created_at) / 3600 AS wait
        FROM (FROM taken WHERE seconds >= 0) c ASOF LEFT JOIN taken f ON f.address = c.address
            AND f.complaint_type = c.complaint_type AND c.closed_at < f.created_at)
    SELECT agency, complaint_type, count(*) AS closures, count(*) FILTER (wait <= 720) AS recurred,
        recurred / closures AS recurrence_rate, avg(wait) FILTER (wait <= 720) AS avg_hours_to_recur
    FROM waits GROUP BY agency, complaint_type"""


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and top complaint type per heat map cell at three resolutions."""
    return grids.grid_density(read_table(spark, data_dir, "raw_requests"))


GRID_DENSITY_SQL = f"""
    WITH {HISTORY},
    counts AS (
        SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
            floor(longitude * cells_per_degree)::INT AS cell_x, complaint_type, count(*) AS n,
            count(complaint_type) AS named
        FROM history, (VALUES (32), (128), (512)) r(cells_per_degree) WHERE located GROUP BY ALL)
    SELECT cells_per_degree, cell_y, cell_x, sum(n)::BIGINT AS requests_count,
        first(complaint_type ORDER BY named DESC, complaint_type) AS top_complaint_type,
        max(named) AS top_count
    FROM counts GROUP BY ALL"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agency's adjacent high-volume grid cells into connected regions."""
    return grids.hotspot_regions(read_table(spark, data_dir, "raw_requests"))


HOTSPOT_REGIONS_SQL = f"""
    WITH RECURSIVE {HISTORY},
    counts AS (
        SELECT agency, floor(latitude * 256)::INT AS cell_y, floor(longitude * 256)::INT AS cell_x,
            count(*) AS requests_count
        FROM history WHERE located AND agency IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY count(*) > avg(count(*)) OVER (PARTITION BY agency)),
    busy AS (SELECT *, row_number() OVER (ORDER BY agency, cell_y, cell_x) AS id FROM counts),
    touching AS MATERIALIZED (
        SELECT a.id AS a, b.id AS b FROM busy a JOIN busy b USING (agency)
        WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1),
    reach(id, origin) AS (
        SELECT a, a FROM touching GROUP BY a HAVING min(b) = a
        UNION SELECT b, origin FROM reach JOIN touching ON a = id WHERE origin < b),
    regions AS (SELECT id, min(origin) AS origin FROM reach GROUP BY id)
    SELECT c.agency, c.cell_y, c.cell_x, c.requests_count,
        o.cell_y AS region_y, o.cell_x AS region_x,
        count(*) OVER (PARTITION BY origin) AS region_cells,
        (sum(c.requests_count) OVER (PARTITION BY origin))::BIGINT AS region_requests
    FROM busy c JOIN regions USING (id) JOIN busy o ON o.id = origin"""


def nearby_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each duplicate to the earliest report of its type within 100 metres and one hour."""
    return proximity.nearby_duplicate_reports(read_requests(spark, data_dir))


_NEARBY_PAIRS = f"""{HISTORY},
    reports AS (
        SELECT unique_key, complaint_type, created_at, latitude, longitude,
            floor(epoch(created_at) / 3600) AS clock
        FROM dated WHERE located AND unique_key IS NOT NULL AND complaint_type IS NOT NULL),
    pairs AS MATERIALIZED (
        SELECT b.unique_key, a.unique_key AS original_key, a.created_at AS original_created_at
        FROM (SELECT *, unnest([clock, clock + 1]) AS reaches FROM reports) a
        JOIN reports b ON b.complaint_type = a.complaint_type AND b.clock = a.reaches
        WHERE a.unique_key <> b.unique_key
            AND (a.created_at, a.unique_key) < (b.created_at, b.unique_key)
            AND b.created_at <= a.created_at + INTERVAL 1 HOUR
            AND ((a.latitude - b.latitude) * 111000) ** 2
                + ((a.longitude - b.longitude) * 84000) ** 2 <= 100 ** 2)"""

NEARBY_DUPLICATE_REPORTS_SQL = f"""
    WITH {_NEARBY_PAIRS}
    FROM pairs QUALIFY row_number() OVER (
        PARTITION BY unique_key ORDER BY original_created_at, original_key) = 1"""


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign requests to incidents: connected components of reports close in space and time."""
    return proximity.incident_clusters(read_requests(spark, data_dir))


INCIDENT_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_NEARBY_PAIRS},
    links(a, b) AS MATERIALIZED (
        SELECT unique_key, original_key FROM pairs
        UNION SELECT original_key, unique_key FROM pairs),
    reach(unique_key, origin) AS (
        SELECT unique_key, unique_key FROM reports
        UNION SELECT b, origin FROM reach JOIN links ON a = unique_key WHERE origin < b)
    SELECT unique_key, min(origin) AS incident_key,
        count(*) OVER (PARTITION BY min(origin)) AS incident_size
    FROM reach GROUP BY unique_key"""


def demand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of request locations for each agency and borough."""
    return centres.demand_centres(read_table(spark, data_dir, "raw_requests"))

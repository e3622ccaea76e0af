"""Publishing queries: delivery quality gates and rollback, the star schema and key recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from civitally.operators.joins import hint_hash_join
from civitally.plans import deliveries, maintenance, nightly, star_schema
from civitally.queries.sql_terms import ARRIVALS, HISTORY, RAW
from civitally.queries.warehouse_runs import build_backfilled_warehouse
from civitally.sources.dataset import read_received, read_requests, read_table
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse

ROLLBACK_DAY = dt.date(2025, 3, 18)


def gated_delivery_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's quality metrics, publish decision and appended row count."""
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    return deliveries.publish_deliveries(
        warehouse, read_table(spark, data_dir, "raw_arrivals")
    )


GATED_DELIVERY_PUBLISH_SQL = f"""
    WITH {HISTORY}, {ARRIVALS},
    figures AS (
        SELECT arrived_at::DATE AS arrival_date, count(*) AS arrived_rows,
            count(*) FILTER (unique_key IS NULL OR created_at IS NULL) AS unreadable_rows,
            count(*) - count(DISTINCT ({RAW})) AS repeated_rows
        FROM arrivals GROUP BY 1),
    judged AS (
        SELECT *, if(count(*) OVER w = 7, median(arrived_rows) OVER w, NULL) AS usual_rows,
            CASE WHEN 20 * unreadable_rows > arrived_rows THEN 'unreadable'
                WHEN 4 * repeated_rows > arrived_rows THEN 'repeated'
                WHEN arrived_rows > 3 * usual_rows OR 3 * arrived_rows < usual_rows THEN 'volume'
                ELSE 'published' END AS verdict
        FROM figures WINDOW w AS (ORDER BY arrival_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
    added AS (
        SELECT min(arrival_date) AS day
        FROM keyed ANTI JOIN history USING (unique_key)
        JOIN judged ON arrival_date = arrived_at::DATE
        WHERE verdict = 'published' AND created_at IS NOT NULL GROUP BY unique_key)
    SELECT *, (SELECT count(*) FROM added WHERE day = arrival_date) AS appended_rows,
        (SELECT count(*) FROM added WHERE day <= arrival_date)
            + (SELECT count(*) FROM history) AS table_rows
    FROM judged"""


def delivery_rollback(
    spark: SparkSession, data_dir: str, day: dt.date = ROLLBACK_DAY
) -> DataFrame:
    """Upsert all deliveries, roll back the one for ``day`` and return the typed requests."""
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    arrivals = read_table(spark, data_dir, "raw_arrivals")
    maintenance.upsert_requests(warehouse, arrivals)
    nightly.refresh_stale(warehouse)
    history = read_table(spark, data_dir, "raw_requests")
    outcomes = deliveries.withdraw_delivery(warehouse, arrivals, day, history)
    merged_arrivals = warehouse.read(maintenance.LAST_MERGE).select(
        "unique_key", "arrival_id"
    )
    restored = outcomes.filter("outcome = 'restored'").withColumnRenamed(
        "arrival_id", "earlier_id"
    )
    # One row per date, so the totals are small enough to broadcast.
    totals = warehouse.read(tables.DAILY_TOTALS).withColumnRenamed(
        "target_date", "created_date"
    )
    return (
        warehouse.read(tables.REQUESTS)
        .join(hint_hash_join(merged_arrivals), "unique_key", "left")
        .join(hint_hash_join(restored), "unique_key", "left")
        .join(broadcast(totals), "created_date", "left")
        .selectExpr(
            "unique_key",
            "created_at",
            "closed_at",
            "status",
            "if(outcome IS NULL, arrival_id, earlier_id) AS arrival_id",
            "outcome IS NOT NULL AS restored",
            "total_requests AS day_total",
        )
    )


DELIVERY_ROLLBACK_SQL = f"""
    WITH {HISTORY}, {ARRIVALS},
    winners AS (
        FROM keyed WHERE arrived_at::DATE <> DATE '{ROLLBACK_DAY}'
        QUALIFY turn = max(turn) OVER (PARTITION BY unique_key)),
    undone AS (
        SELECT unique_key FROM keyed GROUP BY unique_key
        HAVING max(arrived_at)::DATE = DATE '{ROLLBACK_DAY}')
    SELECT unique_key, created_at, closed_at, status, arrival_id,
        coalesce(unique_key IN (FROM undone), false) AS restored,
        nullif(count(created_date) OVER (PARTITION BY created_date), 0) AS day_total
    FROM (FROM history ANTI JOIN winners USING (unique_key) UNION ALL BY NAME FROM winners)"""


def star_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for historical and newly delivered requests, joined to their dimensions."""
    warehouse = Warehouse.scratch(spark)
    star_schema.build_star(warehouse, read_requests(spark, data_dir))
    return star_schema.extend_star(
        warehouse, read_table(spark, data_dir, "raw_arrivals")
    )


# Surrogate key values are arbitrary, so this query covers only the other columns.
STAR_VALUES_SQL = f"""
    WITH {HISTORY}, {ARRIVALS},
    unseen AS (
        FROM keyed ANTI JOIN history USING (unique_key)
        QUALIFY turn = min(turn) OVER (PARTITION BY unique_key))
    SELECT unique_key, coalesce(strftime(created_date, '%Y%m%d')::INT, 0) AS date_id,
        isodow(created_date)::INT AS dow_iso, agency, agency_name, complaint_type, descriptor,
        clean_borough AS borough, incident_zip, hours AS response_time_hours
    FROM (FROM history UNION ALL BY NAME FROM unseen)"""


def keyless_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a valid key, with the recovered key where the best match is unique."""
    received = read_received(spark, data_dir)
    return maintenance.recover_keyless_rows(
        Warehouse.scratch(spark), received
    ).selectExpr(
        "if(arrival_id IS NULL, 'history', 'arrival') AS source",
        "arrival_id",
        "unique_key_str",
        "created_at",
        "agreements",
        "best_keys",
        "outcome",
        "recovered_key",
    )


_MATCH_SCORE = " + ".join(
    f"coalesce(lost.{col_name} = known.{col_name} AND lost.{col_name} <> '', false)::INT"
    for col_name in (
        "agency",
        "complaint_type",
        "descriptor",
        "incident_zip",
        "address",
    )
)

KEYLESS_ROW_RECOVERY_SQL = f"""
    WITH {HISTORY}, {ARRIVALS},
    received AS MATERIALIZED (
        SELECT *, row_number() OVER () AS number
        FROM (FROM history UNION ALL BY NAME FROM arrivals)),
    matches AS (
        SELECT lost.number, known.unique_key, {_MATCH_SCORE} AS agreements
        FROM received lost JOIN received known USING (created_at)
        WHERE lost.unique_key IS NULL AND known.unique_key IS NOT NULL AND agreements >= 4
        QUALIFY agreements = max(agreements) OVER (PARTITION BY lost.number)),
    best AS (
        SELECT number, agreements, count(DISTINCT unique_key) AS keys, min(unique_key) AS first_key
        FROM matches GROUP BY ALL)
    SELECT if(arrival_id IS NULL, 'history', 'arrival') AS source, arrival_id, unique_key_str,
        created_at, agreements, coalesce(keys, 0) AS best_keys,
        CASE best_keys WHEN 0 THEN 'unmatched' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END
            AS outcome,
        if(keys = 1, first_key, NULL) AS recovered_key
    FROM received LEFT JOIN best USING (number) WHERE unique_key IS NULL"""

"""CSV ingestion jobs: load, shard and validate the bulk export, and land CSV chunks."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from civitally.operators.joins import broadcast_if_small
from civitally.plans.run_log import log_rows
from civitally.sources.csv_chunks import (
    land_csv_payloads,
    read_chunk_records,
    skipped_records,
)
from civitally.sources.csv_export import (
    corrupt_records,
    read_export,
    read_export_records,
)
from civitally.sources.shards import (
    DEFAULT_SHARDS,
    plan_shards,
    get_source_file_name,
    write_shards,
)
from civitally.storage import tables
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CORRUPT_RECORDS = Table("ops", "corrupt_export_records")
EXPORT_CHECK_REPORT = Table("ops", "export_check_report")
CHUNK_LANDING_REPORT = Table("ops", "chunk_landing_report")
EXPORT_LANDING_REPORT = Table("ops", "export_landing_report")


def load_export(warehouse: Warehouse, folder: str) -> int:
    """Overwrite the raw table with the export files in a folder and return its row count.

    Corrupt records are skipped. The typed table and the control tables are also dropped, since
    they describe the raw table being replaced.
    """
    raw_requests = read_export(warehouse.spark, folder)
    for table in (tables.INGESTED_FETCHES, tables.LOADED_DAYS, tables.REQUESTS):
        warehouse.drop(table)
    warehouse.reset(tables.RAW_REQUESTS)
    row_count = warehouse.replace(tables.RAW_REQUESTS, raw_requests).count()
    log.info("The raw table holds %d rows from %s", row_count, folder)
    return row_count


def shard_export(
    records: DataFrame,
    folder: str,
    shards: int = DEFAULT_SHARDS,
    compress: bool = False,
) -> DataFrame:
    """Split each file into numbered shards, starting at ``<folder>/source=<file>/part_01.csv``.

    Every shard starts with the source file's header, and corrupt records are preserved. Returns
    the data record count, shard size and shard count per source file. Existing files in the folder
    are overwritten but never deleted, so use a separate folder for each export.
    """
    shard_plan = broadcast_if_small(plan_shards(records, shards))
    shard_count = write_shards(records, shard_plan, folder, compress)
    log.info("Wrote %d shards to %s", shard_count, folder)
    report = shard_plan.withColumn("shards", expr("bigint(size(first_ids))")).drop(
        "first_ids"
    )
    return log_rows(report, "%s: %d data records, shard size %d, %d shards")


def quarantine_export(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Quarantine corrupt export records for repair and return valid and corrupt counts per file."""
    corrupt = warehouse.replace(CORRUPT_RECORDS, corrupt_records(records))
    corrupt_counts = corrupt.groupBy("file_name").agg(
        count("*").alias("corrupt_records")
    )
    report = (
        records.groupBy("file_name")
        .agg(expr("count(*) - 1 AS checked"))
        .join(corrupt_counts, "file_name", "left")
        .fillna(0, ["corrupt_records"])
        .selectExpr(
            "file_name", "checked - corrupt_records AS sound_records", "corrupt_records"
        )
    )
    return log_rows(
        warehouse.replace(EXPORT_CHECK_REPORT, report), "%s: %d sound, %d corrupt"
    )


def land_chunks(
    warehouse: Warehouse,
    folder: str,
    run_date: dt.date | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append a folder's CSV files to the landing table and return the row count per file.

    Nothing is written if the folder has no CSV files. Pass a ``load_id`` to make a retry overwrite
    the previous attempt.

    Raises:
        FileNotFoundError: if the folder does not exist.
    """
    records = materialize(read_chunk_records(warehouse.spark, folder))
    if records.isEmpty():
        log.info("%s holds no CSV records", folder)
        return records.selectExpr("file_name", "0L AS rows_landed")
    payloads = land_csv_payloads(records, run_date or dt.date.today())
    landed = warehouse.append(tables.RAW_PAYLOADS, payloads, load_id, by_month=True)
    landed_counts = landed.groupBy("file_name").agg(count("*").alias("rows_landed"))
    file_names = records.filter("line_id = 0").select("file_name")
    report = file_names.join(landed_counts, "file_name", "left").fillna(0)
    report = log_rows(
        warehouse.replace(CHUNK_LANDING_REPORT, report), "%s: %d rows landed"
    )
    log.info("Landed %d rows in all", report.agg(F.sum("rows_landed")).first()[0])
    return report


def split_and_land(
    warehouse: Warehouse,
    export_folder: str,
    parts_folder: str,
    run_date: dt.date | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Shard each export file and append the shards' records to the landing table.

    A landed row's ``file_name`` is its shard's path in ``parts_folder``, which should be a new
    folder. Returns the total, landed and skipped data record counts per source file. Pass a
    ``load_id`` to make a retry overwrite the previous attempt.

    Raises:
        RuntimeError: if a source file's landed and skipped counts do not sum to its total.
    """
    spark = warehouse.spark
    shard_stats = shard_export(
        materialize(read_export_records(spark, export_folder)), parts_folder
    )
    shard_records = materialize(read_chunk_records(spark, parts_folder, recursive=True))
    payloads = land_csv_payloads(shard_records, run_date or dt.date.today())
    landed = warehouse.append(tables.RAW_PAYLOADS, payloads, load_id, by_month=True)

    source_file = get_source_file_name(col("file_name"))
    zero = lit(0)
    count_cols = ["data_records", "landed_records", "skipped_records"]
    report = warehouse.replace(
        EXPORT_LANDING_REPORT,
        shard_stats.select("file_name", "data_records", zero, zero)
        .union(landed.select(source_file, zero, lit(1), zero))
        .union(
            skipped_records(shard_records).select(
                source_file, zero, zero, "skipped_records"
            )
        )
        .toDF("source_file", *count_cols)
        .groupBy("source_file")
        .agg(*[F.sum(name).alias(name) for name in count_cols]),
    )
    if mismatch := report.filter(
        "data_records <> landed_records + skipped_records"
    ).first():
        raise RuntimeError(f"The records of an export file do not add up: {mismatch}")
    return log_rows(report, "%s: %d data records, %d landed, %d skipped")

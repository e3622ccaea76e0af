"""Read a data directory that stores the recorded feeds as six Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally import schemas
from civitally.operators.requests import ClosedRule, parse_requests
from civitally.session import prepare

TABLE_SCHEMAS = {
    "raw_requests": schemas.RAW_REQUESTS,
    "raw_arrivals": schemas.RAW_ARRIVALS,
    "export_lines": schemas.FILE_RECORDS,
    "chunk_lines": schemas.FILE_RECORDS,
    "api_pages": schemas.SERVICE_PAGES,
    "raw_payloads": schemas.PAYLOAD_TEXTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return (
        prepare(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the request history, using the backfill's timestamp-based closed rule."""
    return parse_requests(read_table(spark, data_dir, "raw_requests"))


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the nightly arrivals, using the daily load's status-based closed rule."""
    return parse_requests(
        read_table(spark, data_dir, "raw_arrivals"), ClosedRule.STATUS
    )


def read_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw history and arrivals. History rows have a null arrival ID and time."""
    history = read_table(spark, data_dir, "raw_requests")
    arrivals = read_table(spark, data_dir, "raw_arrivals")
    return arrivals.unionByName(history, allowMissingColumns=True)

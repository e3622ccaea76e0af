"""ML and approximate queries. These have error bounds instead of exact reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import sketches
from civitally.plans import training
from civitally.sources.dataset import read_arrivals, read_requests, read_table
from civitally.storage.warehouse import Warehouse


def response_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict response hours for the last 60 days' requests, using data known at creation."""
    requests = read_requests(spark, data_dir)
    return training.train_response_time_model(
        Warehouse.scratch(spark), requests
    ).select(
        "unique_key_str",
        "complaint_type",
        "created_at",
        "actual_hours",
        "predicted_hours",
    )


def late_closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent request's probability, as of creation, of not closing within a week."""
    requests = read_requests(spark, data_dir)
    return training.train_late_risk_model(Warehouse.scratch(spark), requests).select(
        "unique_key_str", "agency", "created_at", "is_late", "late_probability"
    )


def borough_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the borough from coordinates for recent requests and those without a valid one."""
    return training.train_borough_model(
        Warehouse.scratch(spark), read_requests(spark, data_dir)
    )


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into 20 service zones and return their centroids, sizes and spreads."""
    raw = read_table(spark, data_dir, "raw_requests")
    return training.build_service_zones(Warehouse.scratch(spark), raw)


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address counts per borough by month, by year and overall from sketches."""
    requests = read_requests(spark, data_dir)
    address_sketches = training.build_address_sketches(
        Warehouse.scratch(spark), requests
    )
    return sketches.distinct_addresses(address_sketches)


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per month and complaint type."""
    return sketches.approx_response_quantiles(read_requests(spark, data_dir))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent addresses (heavy hitters) using bounded memory."""
    return sketches.heavy_addresses(read_table(spark, data_dir, "raw_requests"))


def approx_known_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming key against a stored Bloom filter of historical keys."""
    bloom = training.build_key_filter(
        Warehouse.scratch(spark), read_requests(spark, data_dir)
    )
    return sketches.probe_bloom_filter(read_arrivals(spark, data_dir), bloom)

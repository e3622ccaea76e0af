"""Jobs that fit and store request-level models, service zones and sketches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from civitally.models import boroughs, closure, zones
from civitally.operators import sketches
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RESPONSE_TIME_MODEL = Table("models", "response_time")
RESPONSE_TIME_REPORT = Table("ops", "response_time_report")
LATE_RISK_MODEL = Table("models", "late_risk")
LATE_RISK_REPORT = Table("ops", "late_risk_report")
BOROUGH_CELLS = Table("models", "borough_cells")
BOROUGH_CENTRES = Table("models", "borough_centres")
BOROUGH_REPORT = Table("ops", "borough_model_report")
SERVICE_ZONES = Table("models", "service_zones")
ADDRESS_SKETCHES = Table("models", "address_sketches")
KEY_FILTER = Table("models", "known_key_filter")


def _save_and_log_scores(warehouse: Warehouse, table: Table, scores: DataFrame) -> None:
    log.info("%s: %s", table.name, warehouse.replace(table, scores).first().asDict())


def train_response_time_model(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Fit and store the response time model with its error metrics; return holdout predictions."""
    split = closure.response_time_split(requests)
    model = warehouse.replace(
        RESPONSE_TIME_MODEL, closure.fit_response_time(split.training)
    )
    predictions = materialize(closure.predict_response_time(split.holdout, model))
    _save_and_log_scores(
        warehouse, RESPONSE_TIME_REPORT, closure.response_time_errors(predictions)
    )
    return predictions


def train_late_risk_model(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Fit and store the late closure model with its error metrics; return holdout predictions."""
    split = closure.late_risk_split(requests)
    model = warehouse.replace(LATE_RISK_MODEL, closure.fit_late_risk(split.training))
    predictions = materialize(closure.predict_late_risk(split.holdout, model))
    _save_and_log_scores(
        warehouse, LATE_RISK_REPORT, closure.late_risk_errors(predictions)
    )
    return predictions


def score_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` and ``late_probability`` to typed requests using the stored models.

    Raises:
        LookupError: if either model has not been trained.
    """
    for model in (RESPONSE_TIME_MODEL, LATE_RISK_MODEL):
        if not warehouse.has(model):
            raise LookupError(f"The {model.name} model has not been trained yet")
    scored = closure.predict_response_time(
        requests, warehouse.read(RESPONSE_TIME_MODEL)
    )
    return closure.predict_late_risk(scored, warehouse.read(LATE_RISK_MODEL))


def train_borough_model(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Fit and store the borough model with its accuracy; classify holdout and unlabelled rows."""
    split = boroughs.borough_split(requests)
    fitted = boroughs.fit_boroughs(split.training)
    model = boroughs.BoroughModel(
        warehouse.replace(BOROUGH_CELLS, fitted.cells),
        warehouse.replace(BOROUGH_CENTRES, fitted.centres),
    )
    points = split.holdout.select(
        "unique_key_str", "latitude", "longitude", "known_borough"
    )
    predictions = materialize(boroughs.predict_boroughs(points, model))
    _save_and_log_scores(
        warehouse, BOROUGH_REPORT, boroughs.borough_accuracy(predictions)
    )
    return predictions


def build_service_zones(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Store and return the zone centroids that ``zones.assign_zones`` uses for new requests."""
    return warehouse.replace(SERVICE_ZONES, zones.fit_zones(requests))


def build_address_sketches(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Store and return the monthly sketches of each borough's reporting addresses."""
    return warehouse.replace(ADDRESS_SKETCHES, sketches.address_sketches(requests))


def build_key_filter(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Store and return the Bloom filter of known keys used by ``sketches.probe_bloom_filter``."""
    return warehouse.replace(KEY_FILTER, sketches.key_filter(requests))

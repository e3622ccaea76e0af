"""Streaming job that predicts the resolution time of each new request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civitally.operators.changes import ARRIVAL_ORDER
from civitally.operators.requests import filter_dated
from civitally.plans.training import score_requests
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse
from civitally.streaming.runner import FileStreamSource

FILING_SCORES = Table(
    "marts",
    "filing_scores",
    "unique_key bigint, arrival_id bigint, created_at timestamp_ntz, agency string, "
    "complaint_type string, predicted_hours double, late_probability double",
    by_load=True,
)

_FILING_TIME_COLUMNS = (
    "created_at",
    "created_date",
    "agency",
    "complaint_type",
    "borough",
)


def stream_filing_scores(warehouse: Warehouse, inbox: FileStreamSource) -> None:
    """Score each request's duration and lateness risk once, on its first arrival with ``created_at``.

    Models are reloaded for each batch, so retraining takes effect without a restart. Existing
    scores are not recomputed.
    """

    def process_batch(requests: DataFrame, load_id: str) -> None:
        warehouse.append(FILING_SCORES, score_requests(warehouse, requests), load_id)

    dated_arrivals = filter_dated(inbox.arrivals(warehouse.spark))
    requests = dated_arrivals.select(
        "unique_key", *ARRIVAL_ORDER, *_FILING_TIME_COLUMNS
    )
    inbox.process_first_arrivals(
        requests, warehouse, "filing_scores", process_batch, [FILING_SCORES]
    )

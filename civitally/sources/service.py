"""Read the paginated JSON API, live or recorded, as a DataFrame with one row per response."""

from __future__ import annotations

import datetime as dt
import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civitally import schemas
from civitally.operators.requests import filter_in_days
from civitally.session import limit_batches
from civitally.storage.scratch import materialize

# Takes a URL and a timeout in seconds; returns (status, body), or (None, None) on no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]

# No response, rate limiting, and server errors that are usually transient.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

_PAGE_ROW_SCHEMA = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("page_offset", pa.int64()),
        ("page_limit", pa.int32()),
        ("request_date", pa.date32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)


class Service(Protocol):
    """A source of API responses for a set of days.

    Attributes:
        is_paged: Whether the responses are exactly those requested by ``paginate``.
    """

    is_paged: bool

    def pages(self, days: Collection[dt.date]) -> DataFrame:
        """Return the responses for the given days, including failures."""


@dataclass(frozen=True)
class RecordedService:
    """A service that returns responses recorded during earlier fetches."""

    recorded: DataFrame
    is_paged = False

    def pages(self, days: Collection[dt.date]) -> DataFrame:
        """Return all recorded pages for the given days."""
        return filter_in_days(self.recorded, col("request_date"), days)


class PageResponse(NamedTuple):
    """The result of requesting up to ``limit`` records. ``status`` is None if no response came."""

    limit: int
    status: int | None
    body: str | None


def paginate(
    fetch_page: Callable[[int], PageResponse],
) -> Iterator[tuple[int, PageResponse]]:
    """Yield (offset, response) for each page, stopping after the first invalid or partial one."""
    offset = 0
    while True:
        yield offset, (response := fetch_page(offset))
        if response.status != 200 or not 0 < response.limit <= _count_records(
            response.body
        ):
            return
        offset += response.limit


@dataclass(frozen=True)
class ReplayedService:
    """A service that replays recorded responses through the live pagination logic."""

    recorded: DataFrame
    is_paged = True

    def fetches(self) -> DataFrame:
        """Return the earliest ``request_date`` for each ``fetch_id``."""
        return self.recorded.groupBy("fetch_id").agg(
            F.min("request_date").alias("request_date")
        )

    def pages(self, days: Collection[dt.date]) -> DataFrame:
        """Replay the fetches for the given days, streaming each fetch one page at a time."""
        limit_batches(self.recorded.sparkSession)
        selected_fetches = filter_in_days(self.fetches(), col("request_date"), days)
        return (
            self.recorded.drop("request_date")
            .repartition("fetch_id")
            .join(selected_fetches, "fetch_id")
            .sortWithinPartitions("fetch_id", "page_offset")
            .mapInArrow(_replay, schemas.SERVICE_PAGES)
        )


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    recorded = (page.as_py() for batch in batches for page in batch.to_struct_array())
    for (fetch_id, day), pages in itertools.groupby(
        recorded, itemgetter("fetch_id", "request_date")
    ):
        for offset, response in paginate(partial(_get_recorded_response, pages)):
            yield _build_page_row(fetch_id, day, offset, response)


def _get_recorded_response(later_pages: Iterator[dict], offset: int) -> PageResponse:
    for page in later_pages:
        if page["page_offset"] == offset:
            return PageResponse(page["page_limit"], page["http_status"], page["body"])
    return PageResponse(0, None, None)


def _build_page_row(
    fetch_id: int, day: dt.date, offset: int, response: PageResponse
) -> pa.RecordBatch:
    row = fetch_id, offset, response.limit, day, response.status, response.body
    return pa.record_batch([[value] for value in row], schema=_PAGE_ROW_SCHEMA)


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """An API URL and its request settings. ``max_pages=1`` makes a single capped request per day.

    A request that gets no response or a retryable status is retried after each delay in
    ``retry_pauses``, in seconds.
    """

    url: str
    page_size: int = 50_000
    timeout_seconds: float = 60
    max_pages: int | None = None
    transport: Transport = http_get
    retry_pauses: tuple[float, ...] = (2, 10, 30)

    def page_url(self, day: dt.date, offset: int) -> str:
        """Build the URL for one page of the records created on ``day``.

        The sort uses the unique key as a tiebreaker. Without it, records with the same creation
        time could be duplicated or skipped at page boundaries.
        """
        start = f"{day}T00:00:00"
        end = f"{day + dt.timedelta(days=1)}T00:00:00"
        parameters = {
            "$where": f"created_date >= '{start}' AND created_date < '{end}'",
            "$order": "created_date, unique_key",
            "$limit": self.page_size,
            "$offset": offset,
        }
        return f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(parameters)}"

    def answers(self, day: dt.date) -> Iterator[tuple[int, int | None, str | None]]:
        """Yield (offset, status, body) for a day's pages, through the first that is not full."""
        responses = paginate(lambda offset: self._ask(self.page_url(day, offset)))
        for offset, (_, status, body) in itertools.islice(responses, self.max_pages):
            yield offset, status, body

    def _ask(self, url: str) -> PageResponse:
        for delay in (0, *self.retry_pauses):
            time.sleep(delay)
            status, body = self.transport(url, self.timeout_seconds)
            if status not in _RETRYABLE_STATUSES:
                break
        return PageResponse(self.page_size, status, body)


@dataclass(frozen=True)
class LiveService:
    """A live API client. Executors fetch days in parallel, with one page in memory per task."""

    spark: SparkSession
    endpoint: Endpoint
    connections: int = 8
    is_paged = True

    def pages(self, days: Collection[dt.date]) -> DataFrame:
        """Fetch the given days. Responses are materialized to avoid repeating API calls."""
        endpoint = self.endpoint
        sorted_days = sorted(set(days))
        first_fetch_id = time.time_ns()

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                for offset, status, body in endpoint.answers(sorted_days[index]):
                    response = PageResponse(endpoint.page_size, status, body)
                    yield _build_page_row(
                        first_fetch_id + index, sorted_days[index], offset, response
                    )

        num_partitions = max(1, min(self.connections, len(sorted_days)))
        day_indices = self.spark.range(len(sorted_days), numPartitions=num_partitions)
        return materialize(
            day_indices.mapInArrow(fetch_partition, schemas.SERVICE_PAGES)
        )


def _count_records(body: str | None) -> int:
    """Return the length of a JSON array of objects, or 0 for anything else, including ``NaN``."""
    # Replace each object with a sentinel as it is parsed, so the records are never kept in memory.
    sentinel = object()
    try:
        parsed = json.loads(
            body or "",
            object_pairs_hook=lambda _: sentinel,
            parse_constant=int,
            parse_int=float,
        )
    except (ValueError, RecursionError):
        return 0
    is_valid = isinstance(parsed, list) and all(record is sentinel for record in parsed)
    return len(parsed) if is_valid else 0

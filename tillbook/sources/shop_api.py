"""Client for calling the web shops' API from Spark tasks."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.session import register_pickle_by_value
from tillbook.sources.tables import FEED_RESPONSE

register_pickle_by_value(__name__)

# A GET request: (backend id, path, query parameters) -> (HTTP status, body). Runs on the executors.
Fetch = Callable[[int, str, Mapping[str, str]], tuple[int, str | None]]

# Sentinel status recorded when no response was received.
NO_RESPONSE = 0

# Transient failures: no response, overload and outages. Other error statuses are not retried.
RETRYABLE_STATUSES = (NO_RESPONSE, 408, 429, 500, 502, 503, 504)

# Statuses that indicate an invalid or expired token.
AUTH_ERROR_STATUSES = (401, 403)


@dataclass(frozen=True)
class Shop:
    """A shop's API endpoint. ``url`` has a ``{path}`` placeholder; ``headers`` hold the token."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class HttpFetch:
    """HTTP implementation of ``Fetch``, with shops keyed by backend id."""

    shops: Mapping[int, Shop]
    timeout_seconds: float = 30

    def __call__(
        self, backend_id: int, path: str, parameters: Mapping[str, str]
    ) -> tuple[int, str | None]:
        shop = self.shops[backend_id]
        request = Request(
            f"{shop.url.format(path=quote(path))}?{urlencode(parameters)}"
        )
        for name, value in shop.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return NO_RESPONSE, None


@dataclass(frozen=True)
class ShopApi:
    """Shop API client with concurrency and retry settings.

    Attributes:
        connections: the number of concurrent requests. Limited by the shops, not the cluster.
        attempts: the maximum number of attempts per request, including the first.
        backoff_seconds: the delay before the first retry; it doubles with each subsequent retry.
    """

    fetch: Fetch
    connections: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Send the requests and return one response row per attempt.

        Each request needs the response columns ``run_id``, ``backend_id``, ``entity``, ``page``
        and ``external_id``, plus a ``path``, a ``parameters`` map, and an ``id`` that starts a
        block of ``attempts`` unused ids. Requests are read-only, so a lost task is safe to retry.
        """
        schema = StructType.fromDDL(FEED_RESPONSE.schema)
        partitioned_df = requests_df.repartition(
            self.connections, "id"
        ).sortWithinPartitions("id")
        fetch_partition = partial(
            _fetch_batches, self.fetch, self._waits, to_arrow_schema(schema)
        )
        return partitioned_df.mapInArrow(fetch_partition, schema)

    @property
    def patient_fetch(self) -> Fetch:
        """``fetch`` wrapped with retries, for tasks that build their requests one at a time."""
        return partial(_fetch_with_retries, self.fetch, self._waits)

    @property
    def _waits(self) -> list[float]:
        return [
            0,
            *(self.backoff_seconds * 2**retry for retry in range(self.attempts - 1)),
        ]


def _fetch_batches(
    fetch: Fetch,
    waits: list[float],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            row
            for request in batch.to_pylist()
            for row in _iter_attempts(fetch, waits, request)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _fetch_with_retries(
    fetch: Fetch,
    waits: list[float],
    backend_id: int,
    path: str,
    parameters: Mapping[str, str],
) -> tuple[int, str | None]:
    request = {
        "id": 0,
        "backend_id": backend_id,
        "path": path,
        "parameters": parameters,
    }
    *_, last_attempt = _iter_attempts(fetch, waits, request)
    return last_attempt["http_status"], last_attempt["body"]


def _iter_attempts(fetch: Fetch, waits: list[float], request: dict) -> Iterator[dict]:
    for attempt, wait in enumerate(waits):
        time.sleep(wait)
        # Take the timestamp first, so a change made during the request is not treated as imported.
        started_at = datetime.now(UTC).replace(tzinfo=None)
        status, body = fetch(
            request["backend_id"], request["path"], dict(request["parameters"])
        )
        response = {"ingest_ts": started_at, "http_status": status, "body": body}
        yield request | response | {"id": request["id"] + attempt}
        if not _is_retryable(status, body):
            return


def _is_retryable(status: int, body: str | None) -> bool:
    """Return True for a transient failure or a 200 response with invalid (e.g. truncated) JSON."""
    if status != 200:
        return status in RETRYABLE_STATUSES
    try:
        json.loads(body or "")
    except ValueError:
        return True
    return False

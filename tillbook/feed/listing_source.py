"""Spark data source for the shops' paginated listings, with filter pushdown.

A listing's page count is not known in advance, so each of its n readers fetches every n-th page
until it reaches one that is not full. A lower bound on ``changed_ts`` is pushed down as the request
predicate, and filters on ``backend_id`` and ``entity`` prune the listings. Spark reapplies all
filters to the returned rows.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import lru_cache, partial
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.feed.filters import changed_since
from tillbook.feed.listings import ENDPOINTS, PAGE_SIZE
from tillbook.feed.records import ENTITY_SCHEMAS
from tillbook.session import register_pickle_by_value
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.shop_api import Fetch, ShopApi

register_pickle_by_value(__name__)

FILTER_PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"
SCHEMA = """backend_id bigint, entity string, page int, external_id string, name string,
            changed_ts timestamp_ntz"""

_TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", re.ASCII)
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_DAY = timedelta(days=1)
_REQUEST_TIME_FORMAT = "%Y/%m/%d %H:%M:%S"


class ListingError(RuntimeError):
    """Raised when a listing cannot be read completely, to avoid returning a partial result."""


@dataclass(frozen=True)
class Listing:
    """A shop's listing endpoint for one entity, and the fields to request from it.

    Attributes:
        time_fields: the registration and update timestamp fields; empty for suppliers.
        query: request predicate template that matches changes since the Unix epoch.
    """

    backend_id: int
    entity: str
    path: str
    id_field: str
    name_field: str
    time_fields: tuple[str, ...]
    query: str | None

    def parameters(self, page: int, since: datetime | None) -> dict[str, str]:
        """Build a page's request parameters, optionally limited to changes since a local time."""
        fields = ",".join([self.id_field, self.name_field, *self.time_fields])
        params = {"select": fields, "result_count": str(PAGE_SIZE), "page": str(page)}
        if since:
            params["query"] = self.query.replace(
                *(f"{t:{_REQUEST_TIME_FORMAT}}" for t in (_EPOCH, since))
            )
        return params

    def row(self, element: object, zone: ZoneInfo) -> dict:
        """Convert a listing element to a row. Missing or incorrectly typed values become null."""
        fields = element if isinstance(element, dict) else {}
        id_ = fields.get(self.id_field)
        name = fields.get(self.name_field)
        timestamps = (
            _parse_utc_micros(fields.get(key), zone) for key in self.time_fields
        )
        return {
            "backend_id": self.backend_id,
            "entity": self.entity,
            "external_id": str(id_) if type(id_) is int else None,
            "name": name.encode(errors="replace") if isinstance(name, str) else None,
            "changed_ts": max(
                (ts for ts in timestamps if ts is not None), default=None
            ),
        }


@dataclass
class ListingReader(source.DataSourceReader):
    """Reads ``listings`` in full, or incrementally from the local time ``since`` if it is set."""

    fetch: Fetch
    listings: list[Listing]
    readers: int
    zone: ZoneInfo
    schema: pa.Schema
    since: datetime | None = None

    def partitions(self) -> list[source.InputPartition]:
        """Return one input partition per listing and reader, holding the listing and start page."""
        start_pages = range(1, self.readers + 1)
        splits = [
            (listing, start_page)
            for listing in self.listings
            for start_page in start_pages
        ]
        return [source.InputPartition(split) for split in splits or [None]]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield one batch per page. Requests are read-only, so task retries are safe."""
        if partition.value:
            listing, start_page = partition.value
            for page, elements in self._pages(listing, start_page):
                rows = [
                    listing.row(element, self.zone) | {"page": page}
                    for element in elements
                ]
                yield from (
                    pa.Table.from_pylist(rows, self.schema).to_batches() if rows else ()
                )

    def _pages(self, listing: Listing, page: int) -> Iterator[tuple[int, list]]:
        """Yield this reader's pages, up to and including the listing's first partial page.

        A reader can overshoot the end of the listing, where the shop's responses are undefined. It
        therefore buffers one page and checks the other readers' pages for the true last page
        before yielding the remainder.
        """
        step = self.readers
        fetch = lru_cache(2 * step + 2)(partial(self._fetch, listing))

        def is_full(page_number: int) -> bool:
            return (
                isinstance(result := fetch(page_number), list)
                and len(result) >= PAGE_SIZE
            )

        while is_full(page):
            if page > step:
                yield page - step, fetch(page - step)
            page += step

        last_page = next(
            n for n in range(max(page - 2 * step, 0) + 1, page + 1) if not is_full(n)
        )
        label = f"the {listing.entity}s of shop {listing.backend_id}"
        if isinstance(error := fetch(last_page), str):
            raise ListingError(f"page {last_page} of {label} {error}")
        if page == last_page and any(
            map(is_full, range(last_page + step + 1, last_page + 2 * step))
        ):
            raise ListingError(
                f"{label} go on long after their short page {last_page}; read them again"
            )
        yield from ((n, fetch(n)) for n in (page - step, page) if 1 <= n <= last_page)

    def _fetch(self, listing: Listing, page: int) -> list | str:
        """Fetch a page and return its elements, or an error message on failure."""
        params = listing.parameters(page, self.since)
        status, body = self.fetch(listing.backend_id, listing.path, params)
        if status != 200:
            return f"failed with status {status}"
        try:
            elements = json.loads(body or "")
        except ValueError:
            return "is not whole JSON"
        return elements if isinstance(elements, list) else "is not an array"


@dataclass
class FilteringReader(ListingReader):
    """A listing reader that pushes query filters down to the API requests.

    Attributes:
        journal: a file that logs the pushed filters for each scan of one DataFrame. Only Spark's
            planning workers on the driver host access it. Spark 4.1 reuses the last planned reader
            for all of these scans, so pushdown is disabled once any two of them differ.
    """

    journal: Path = field(kw_only=True)

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Push down supported filters. Pushdown is inexact, so return all for Spark to reapply."""
        listings, since = self.listings, None
        for condition in filters:
            match condition:
                case source.EqualTo(("backend_id" | "entity" as name,), value):
                    listings = [
                        listing
                        for listing in listings
                        if getattr(listing, name) == value
                    ]
                case source.In(("backend_id" | "entity" as name,), values):
                    listings = [
                        listing
                        for listing in listings
                        if getattr(listing, name) in values
                    ]
                case (
                    source.GreaterThan(("changed_ts",), datetime() as bound)
                    | source.GreaterThanOrEqual(("changed_ts",), datetime() as bound)
                    | source.EqualTo(("changed_ts",), datetime() as bound)
                ) if (_EPOCH < bound < datetime.max - 2 * _DAY):
                    since = max(self._local_second(bound), since or datetime.min)
                    listings = [listing for listing in listings if listing.query]
        with self.journal.open("a") as journal:
            print(
                since,
                [(listing.backend_id, listing.entity) for listing in listings],
                file=journal,
            )
        if len(set(self.journal.read_text().splitlines())) == 1:
            self.listings, self.since = listings, since
        return filters

    def _local_second(self, utc_ts: datetime) -> datetime:
        """Convert a UTC lower bound to shop local time, truncated to the second.

        Uses the smaller of the current and next day's UTC offsets so no records are missed when
        daylight saving time ends.
        """
        local_times = (
            ts.replace(tzinfo=UTC).astimezone(self.zone)
            for ts in (utc_ts, utc_ts + _DAY)
        )
        return (utc_ts + min(ts.utcoffset() for ts in local_times)).replace(
            microsecond=0
        )


class ShopListings:
    """Registers shop listings with a Spark session as a data source named ``self.format``.

    Args:
        api: the client used to fetch pages. It is serialized to the executors with the data source
            rather than passed as an option, so that tokens never appear in a query plan.
        listings: the entities to expose, keyed by backend ID.
        readers: the number of parallel tasks per listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        api: ShopApi,
        listings: Mapping[int, Iterable[str]],
        readers: int = 4,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        if readers < 1:
            raise ValueError("a listing needs at least one reader")
        self.spark = spark
        self.format = f"shop_listings_{uuid.uuid4().hex}"
        all_listings = [
            _build_listing(backend_id, entity)
            for backend_id, entities in listings.items()
            for entity in entities
        ]
        format_name = self.format
        fetch = api.patient_fetch
        zone = ZoneInfo(settings.time_zone)

        class ListingSource(source.DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def schema(self) -> str:
                return SCHEMA

            def reader(self, schema: StructType) -> ListingReader:
                reader_args = (
                    fetch,
                    all_listings,
                    readers,
                    zone,
                    to_arrow_schema(schema),
                )
                if journal := self.options.get("journal"):
                    return FilteringReader(*reader_args, journal=Path(journal))
                return ListingReader(*reader_args)

        spark.dataSource.register(ListingSource)

    def read(self) -> DataFrame:
        """Return a DataFrame with one row per listing element.

        ``changed_ts`` is the later of the registration and update timestamps, in UTC.

        Filters are pushed down if the session enables ``FILTER_PUSHDOWN_KEY``, as ``build_session``
        does. Pushdown stops if the DataFrame is reused with different filters, so call this once
        per query. Spark actions raise ``ListingError`` if a page fails before the end of a listing.
        """
        reader = self.spark.read.format(self.format)
        if self.spark.conf.get(FILTER_PUSHDOWN_KEY).lower() == "true":
            reader = reader.option(
                "journal", SparkFiles.get(f"listing-scans-{uuid.uuid4().hex}")
            )
        # Add an always-true filter because Spark reuses the last planned reader for unfiltered scans.
        return reader.load().where("page >= 1")


def _build_listing(backend_id: int, entity: str) -> Listing:
    api_fields = {spec.name: spec.source for spec in ENTITY_SCHEMAS[entity].fields}
    time_fields = tuple(
        api_fields[name]
        for name in ("registered_ts", "updated_ts")
        if name in api_fields
    )
    query = json.dumps([changed_since(_EPOCH).query(entity)]) if time_fields else None
    id_field, (path, _) = ENTITY_SCHEMAS[entity].fields[0].source, ENDPOINTS[entity]
    return Listing(
        backend_id, entity, path, id_field, api_fields["name"], time_fields, query
    )


def _parse_utc_micros(text: object, zone: ZoneInfo) -> int | None:
    if not (isinstance(text, str) and _TIMESTAMP_PATTERN.fullmatch(text)):
        return None
    try:
        local_ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (local_ts - _EPOCH - zone.utcoffset(local_ts)) // _MICROSECOND

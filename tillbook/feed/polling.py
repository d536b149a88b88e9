"""Poll shops incrementally: list changes since each cursor, fetch them and land every response."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feed.bindings import NO_ID
from tillbook.feed.cursors import poll_bounds
from tillbook.feed.filters import Filters, all_of, changed_since
from tillbook.feed.listings import (
    ENDPOINTS,
    PAGE_SIZE,
    check_pages,
    run_outcomes,
    stored_pages,
)
from tillbook.feed.records import (
    RECORD_KEY,
    ENTITY_SCHEMAS,
    validate_records,
    get_latest_valid_records,
)
from tillbook.functions.dates import to_local
from tillbook.functions.payload import Field, ObjectList
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lacking
from tillbook.operators.ordered import OrderedRows
from tillbook.session import materialize
from tillbook.sources.files import exists
from tillbook.sources.ledger import Ledger
from tillbook.sources.shop_api import AUTH_ERROR_STATUSES, ShopApi
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import FEED_RESPONSE, KEY_FIELDS, Table
from tillbook.sync.dependencies import needed_items, needed_suppliers
from tillbook.sync.orders import with_waiting_orders

# Record keys queued by a poll that have no definitive response yet.
OUTSTANDING = Table("outstanding", KEY_FIELDS, key=tuple(RECORD_KEY))

_RESPONSE_STATUS_COLUMNS = [*RECORD_KEY, "http_status", "reason"]


class PollError(RuntimeError):
    """A poll had an auth error or an incomplete listing. All received responses were landed."""


@dataclass(frozen=True)
class PollRun:
    """A poll of one shop and entity, with its listing and record request parameters."""

    run_id: int
    backend_id: int
    entity: str
    path: str
    listing: dict[str, str]
    record: dict[str, str]
    is_filtered: bool


RUNS_TYPE = """array<struct<run_id: bigint, backend_id: bigint, entity: string, path: string,
                            listing: map<string, string>, record: map<string, string>>>"""


def poll_shops(
    ledger: Ledger,
    api: ShopApi,
    folder: str,
    backends: Sequence[int] = (),
    calls_per_commit: int = 1_000_000,
    filters: Filters | None = None,
    keys: DataFrame | None = None,
    strict: bool = True,
) -> DataFrame:
    """Poll the shops, append the responses to ``folder``, and return this poll's responses.

    Fetches the listed records and any keys outstanding from earlier polls, then the unbound items
    of new and quarantined orders, then the unbound suppliers of the fetched items. A key remains
    outstanding until its shop returns a valid record or a 404, regardless of which shops the
    intervening polls cover.

    If the previous poll was interrupted, it is resumed instead, skipping completed requests.
    Cursors are not updated here: they advance when an import publishes a complete listing's data.

    Args:
        backends: the shops to poll, or all shops if empty.
        calls_per_commit: maximum calls per commit, which limits the responses lost on interruption.
        filters: a filter per entity, sent with its listing requests. Filtered pages are hidden
            from the import so that they do not advance a cursor.
        keys: additional record keys to fetch, whether or not they are listed.
        strict: whether an incomplete poll raises ``PollError`` after landing all responses.
    """
    landing = _LandingZone(ledger.spark, api, folder, calls_per_commit)
    state = landing.state
    if not state.notes.get("runs"):
        new_runs = _create_runs(
            ledger, backends, landing.last_run_id + 1, filters or {}
        )
        state = state.stage(notes={"runs": [asdict(run) for run in new_runs]})
    state = state.stage(append={} if keys is None else {OUTSTANDING: keys}).publish()

    runs = [PollRun(**run) for run in state.notes["runs"]]
    pages, failed_runs = _fetch_listings(landing, runs)
    listed_keys = pages.where("reason IS NULL").withColumn(
        "external_id", F.explode("listed")
    )
    requested_keys = _fetch_with_dependencies(
        ledger, landing, runs, listed_keys, state.read(OUTSTANDING)
    )
    responses = landing.read(runs)
    state.stage(
        replace={OUTSTANDING: _get_outstanding_keys(requested_keys, responses)},
        notes={"runs": []},
    ).publish()

    auth_errors = responses.where(F.col("http_status").isin(*AUTH_ERROR_STATUSES))
    if strict and (failed_runs or not auth_errors.isEmpty()):
        incomplete_listings = (
            ", ".join(f"{run.entity}s of shop {run.backend_id}" for run in failed_runs)
            or "none"
        )
        raise PollError(
            f"{auth_errors.count()} calls were refused; incomplete listings: {incomplete_listings}"
        )
    return responses


def fetch_records(
    ledger: Ledger, api: ShopApi, folder: str, keys: DataFrame
) -> DataFrame:
    """Fetch only ``keys`` from the shops, append the responses to ``folder``, and return them."""
    landing = _LandingZone(ledger.spark, api, folder)
    runs = _create_runs(ledger, (), landing.last_run_id + 1, {})
    landing.call(
        _build_record_requests(landing.table(runs), keys.select(*RECORD_KEY).distinct())
    )
    return landing.read(runs)


class _LandingZone:
    """Landing folder for API responses. Assigns ids greater than any already stored."""

    def __init__(
        self,
        spark: SparkSession,
        api: ShopApi,
        folder: str,
        calls_per_commit: int = 1_000_000,
    ):
        self.spark = spark
        self.api = api
        self.calls_per_commit = calls_per_commit
        # Readers of the landing folder ignore paths prefixed with an underscore.
        self.state = Snapshot.open(spark, f"{folder}/_polls")
        self.folders = {False: folder, True: f"{folder}/_polls/filtered_pages"}
        max_ids = self._responses().selectExpr(
            "coalesce(max(id), 0)", "coalesce(max(run_id), 0)"
        )
        self.last_id, last_run_id = max_ids.first()
        reserved_run_ids = (run["run_id"] for run in self.state.notes.get("runs", ()))
        self.last_run_id = max([last_run_id, *reserved_run_ids])

    def table(self, runs: list[PollRun]) -> DataFrame:
        """Convert ``runs`` to a DataFrame with one row per run."""
        runs_json = json.dumps([asdict(run) for run in runs])
        return self.spark.sql(
            f"SELECT inline(from_json(:runs, '{RUNS_TYPE}'))", {"runs": runs_json}
        )

    def read(self, runs: list[PollRun]) -> DataFrame:
        """Read the responses landed so far for ``runs``."""
        return self._responses().where(
            F.col("run_id").isin([run.run_id for run in runs])
        )

    def call(self, requests: DataFrame, is_filtered: bool = False) -> None:
        """Send the requests in batches, committing the responses after each batch."""
        ordered = OrderedRows.by(requests, ["run_id", "page", "external_id"]).numbered(
            "place"
        )
        first_id_sql = f"{self.last_id + 1} + (place - 1) * {self.api.attempts}"
        numbered = ordered.with_columns(id=first_id_sql).rows
        self.last_id += ordered.count * self.api.attempts
        for offset in range(0, ordered.count, self.calls_per_commit):
            batch = numbered.where(
                F.col("place").between(offset + 1, offset + self.calls_per_commit)
            )
            self.api.call(batch).write.mode("append").parquet(self.folders[is_filtered])

    def _responses(self) -> DataFrame:
        paths = (
            folder for folder in self.folders.values() if exists(self.spark, folder)
        )
        return FEED_RESPONSE.read(self.spark, *paths)


def _fetch_listings(
    landing: _LandingZone, runs: list[PollRun]
) -> tuple[DataFrame, list[PollRun]]:
    """Fetch all listing pages for ``runs`` and return the pages and the failed runs.

    The page count is unknown, so pages are fetched in rounds, doubling the page limit each time.
    This takes fewer than twice as many requests as sequential pagination.
    """
    max_page, active_runs, outcomes = 1, runs, {}
    pages = check_pages(landing.read(runs))
    while active_runs:
        valid_pages = pages.where("reason IS NULL")
        for is_filtered in {run.is_filtered for run in active_runs}:
            run_group = landing.table(
                [run for run in active_runs if run.is_filtered == is_filtered]
            )
            pending_requests = lacking(
                _build_page_requests(run_group, max_page),
                valid_pages,
                ["run_id", "page"],
            )
            landing.call(pending_requests, is_filtered)
        pages = stored_pages(landing.read(runs))
        finished_runs = run_outcomes(pages).where(
            f"is_complete OR readable_pages < {max_page}"
        )
        outcomes = dict(finished_runs.select("run_id", "is_complete").collect())
        max_page, active_runs = 2 * max_page, [
            run for run in active_runs if run.run_id not in outcomes
        ]
    return pages, [run for run in runs if not outcomes[run.run_id]]


def _fetch_with_dependencies(
    ledger: Ledger, landing: _LandingZone, runs: list[PollRun], *keys: DataFrame
) -> DataFrame:
    """Fetch ``keys``, then their item and supplier dependencies, and return the combined keys."""

    def fetch(requested_keys: DataFrame) -> DataFrame:
        requested_keys = materialize(
            requested_keys.select(*RECORD_KEY).dropna().distinct()
        )
        outstanding_keys = _get_outstanding_keys(requested_keys, landing.read(runs))
        landing.call(_build_record_requests(landing.table(runs), outstanding_keys))
        return requested_keys

    def fetch_dependencies(entity: str, dependencies: DataFrame) -> DataFrame:
        dependency_keys = dependencies.where(F.col("external_id") != NO_ID).withColumn(
            "entity", F.lit(entity)
        )
        return fetch(dependency_keys.join(initial_keys, RECORD_KEY, "left_anti"))

    initial_keys = fetch(union_all(*keys))
    orders = validate_records(with_waiting_orders(ledger, landing.read(runs)), "order")
    item_keys = fetch_dependencies("item", needed_items(ledger, orders))
    latest_items = get_latest_valid_records(
        validate_records(landing.read(runs), "item"), "source_supplier_id"
    )
    return union_all(
        initial_keys,
        item_keys,
        fetch_dependencies("supplier", needed_suppliers(ledger, latest_items)),
    )


def _get_outstanding_keys(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the keys that have neither a valid record nor a 404 in ``responses``."""
    records = union_all(
        *(
            validate_records(responses, entity).select(*_RESPONSE_STATUS_COLUMNS)
            for entity in ENTITY_SCHEMAS
        )
    )
    return lacking(
        keys, records.where("reason IS NULL OR http_status = 404"), RECORD_KEY
    )


def _create_runs(
    ledger: Ledger, backends: Sequence[int], first_run_id: int, filters: Filters
) -> list[PollRun]:
    """Create one run per configured shop and entity, starting from the shop's cursor."""
    bounds = poll_bounds(ledger).withColumn(
        "since", to_local("since", ledger.settings.time_zone)
    )
    if backends:
        bounds = bounds.where(F.col("backend_id").isin(*backends))
    runs = []
    for run_id, (backend_id, entity, since) in enumerate(
        sorted(bounds.collect()), first_run_id
    ):
        path, listing_field_count = ENDPOINTS[entity]
        fields = ENTITY_SCHEMAS[entity].fields
        listing_params = {
            "select": _format_field_selection(fields[:listing_field_count]),
            "result_count": str(PAGE_SIZE),
        }
        conditions = [changed_since(since)] if since else []
        if is_filtered := filters.get(entity, all_of()) != all_of():
            conditions.append(filters[entity])
        if conditions:
            listing_params["query"] = json.dumps(
                [condition.query(entity) for condition in conditions]
            )
        record_params = {"select": _format_field_selection(fields)}
        runs.append(
            PollRun(
                run_id,
                backend_id,
                entity,
                path,
                listing_params,
                record_params,
                is_filtered,
            )
        )
    return runs


def _format_field_selection(fields: Sequence[Field]) -> str:
    return ",".join(
        (
            f"{field.source}({_format_field_selection(field.kind.shape.fields)})"
            if isinstance(field.kind, ObjectList)
            else field.source
        )
        for field in fields
    )


def _build_page_requests(runs: DataFrame, max_page: int) -> DataFrame:
    return runs.withColumn(
        "page", F.expr(f"explode(sequence(1, {max_page}))")
    ).selectExpr(
        "run_id",
        "backend_id",
        "entity",
        "page",
        "path",
        "CAST(NULL AS string) AS external_id",
        "map_concat(listing, map('page', string(page))) AS parameters",
    )


def _build_record_requests(runs: DataFrame, keys: DataFrame) -> DataFrame:
    return keys.join(runs, ["backend_id", "entity"]).selectExpr(
        "run_id",
        "backend_id",
        "entity",
        "external_id",
        "CAST(NULL AS int) AS page",
        "concat(path, '/', external_id) AS path",
        "record AS parameters",
    )

"""Parquet tables with atomic multi-table commits.

Each table consists of a base table plus the rows that later batches inserted or updated, stored as
plain Parquet under ``<table>/changes/batch=<n>``. Rows that may supersede an older row are flagged,
and only their keys are merged on read, so appended rows need no aggregation. A small commit marker
records the last committed batch, so a job's changes become visible when it writes that marker, and
those of an interrupted job never do.
"""

from __future__ import annotations

import dataclasses
import threading
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import count
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators import joins
from tillbook.operators.groups import union_all
from tillbook.session import run_concurrently, materialize, start
from tillbook.sources.files import glob_status, qualify_path
from tillbook.sources.markers import CommitMarker, commit_marker, read_latest_marker
from tillbook.sources.tables import Table

TableData = Mapping[Table, DataFrame]


class TableManifest(NamedTuple):
    """The location and layout of a table's published data.

    Attributes:
        whole: the path of the latest base table, if any.
        is_partitioned: whether the base table is partitioned by the table's ``folders`` columns.
        first_batch: the first change batch since the base table was written, if any.
        has_rewrites: whether the change batches include updates or upserts.
    """

    whole: str | None = None
    is_partitioned: bool = False
    first_batch: int | None = None
    has_rewrites: bool = False


class _StagedChange:
    """A pending append, merge (upsert) or update for one table."""

    def __init__(self, kind: str, table: Table, rows: DataFrame) -> None:
        self.kind, self.table = kind, table
        self.rows = table.conform(rows, fill=kind == "append")
        self.needs_old_rows = kind == "update" or len(self.rows.columns) < len(
            table.columns
        )
        self.is_computed = False
        self._lock = threading.Lock()

    def compute(self) -> None:
        """Materialize the rows in scratch storage, since they will be read more than once."""
        with self._lock:
            if not self.is_computed:
                self.rows, self.is_computed = materialize(self.rows), True

    @property
    def keys(self) -> DataFrame:
        """The keys that this change writes. Updates exclude keys with nulls, which never match."""
        keys_df = self.rows.select(*self.table.key)
        not_null_filter = " AND ".join(
            f"`{name}` IS NOT NULL" for name in self.table.key
        )
        return keys_df.where(not_null_filter) if self.kind == "update" else keys_df

    def applied_to(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with this change applied."""
        key_columns = list(self.table.key)
        if self.needs_old_rows:
            return (joins.update if self.kind == "update" else joins.upsert)(
                rows, self.rows, key_columns
            )
        if self.kind == "merge":
            rows = rows.join(self.rows, key_columns, "left_anti").select(
                *self.table.columns
            )
        return rows.unionByName(self.rows)


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the tables in a folder.

    ``stage`` returns a snapshot with additional changes, which a job's later steps can read.
    ``publish`` then writes each changed table once, including only the rows that changed.

    Attributes:
        folder: where changes are written; None if the snapshot is read-only.
        version: the published batch that this snapshot is based on.
        tables: the manifests of the tables written so far, keyed by table name.
        notes: metadata published with the tables, such as a stream's progress.
        abandoned: batches below ``version`` whose job stopped before it could publish them.
        pending: the staged changes, in order.
    """

    spark: SparkSession
    folder: str | None
    version: int = 0
    tables: Mapping[str, TableManifest] = dataclasses.field(default_factory=dict)
    notes: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    abandoned: Sequence[int] = ()
    pending: tuple[_StagedChange, ...] = ()
    _scans: dict[tuple, DataFrame] = dataclasses.field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the latest snapshot of ``folder``. All tables are empty before the first commit."""
        return cls(spark, folder).latest()

    def latest(self) -> Self:
        """Return the latest published snapshot of the same folder."""
        version, marker = read_latest_marker(self.spark, self.writable_folder)
        return self._as_of(version, marker or {"tables": {}, "notes": {}})

    def has(self, table: Table) -> bool:
        """Return whether the table has been written or has staged changes, even if it is empty."""
        return table.name in self.tables or bool(self._changes(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this snapshot, including staged changes."""
        changes = self._changes(table)
        cache_key = (table, self.tables.get(table.name), *changes)
        if cache_key not in self._scans:
            if not all(change.is_computed for change in changes):
                # Start materializing all staged changes, as the other tables are usually read next.
                start(
                    self.spark,
                    (other.compute for other in self.pending if not other.is_computed),
                )
                for change in changes:
                    change.compute()
            self._scans[cache_key] = _apply_changes(changes, self._published(table))
        return self._scans[cache_key]

    def read_keys(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``. History for other keys is scanned but not merged."""
        if self._changes(table):
            return joins.semi_join(self.read(table), keys_df, table.key)
        return self._published(table, keys_df)

    def only_staged(self, table: Table) -> Self:
        """Return a copy of this snapshot for reading only the unpublished rows of ``table``."""
        other_manifests = {
            name: manifest
            for name, manifest in self.tables.items()
            if name != table.name
        }
        return dataclasses.replace(self, tables=other_manifests)

    def stage(
        self,
        *,
        append: TableData | None = None,
        update: TableData | None = None,
        merge: TableData | None = None,
        replace: TableData | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Self:
        """Return a snapshot with these changes staged. Other readers cannot see them yet.

        Args:
            append: rows to insert. Missing columns are filled with nulls.
            update: updates to existing rows by key. Only the provided columns are overwritten.
            merge: rows to upsert. Like ``update``, but rows with a new key are inserted.
            replace: full replacement data, partitioned by any ``folders`` columns it contains.
            notes: metadata entries to add or overwrite.
        """
        write_base = partial(_write_base_table, self.writable_folder)
        write_tasks = (
            partial(write_base, table, rows) for table, rows in (replace or {}).items()
        )
        tables_by_kind = {"update": update, "merge": merge, "append": append}
        changes = [
            _StagedChange(kind, table, rows)
            for kind, tables in tables_by_kind.items()
            for table, rows in (tables or {}).items()
        ]
        return self._with(
            dict(run_concurrently(self.spark, write_tasks)), changes, notes or {}
        )

    def combined(self, *branches: Self) -> Self:
        """Combine, in order, the changes that ``branches`` staged independently on this snapshot.

        Raises:
            ValueError: if two branches changed the same ``notes`` entry, and so may have
                allocated the same ids.
        """
        merged = self
        for branch in branches:
            notes = _get_changed_entries(branch.notes, self.notes)
            if conflicting_keys := notes.keys() & _get_changed_entries(
                merged.notes, self.notes
            ):
                raise ValueError(
                    f"two steps changed the notes {sorted(conflicting_keys)}"
                )
            changes = [
                change for change in branch.pending if change not in self.pending
            ]
            merged = merged._with(
                _get_changed_entries(branch.tables, self.tables), changes, notes
            )
        return merged

    def publish(self) -> Self:
        """Write the staged changes as one batch and commit it as the folder's current version."""
        folder = self.writable_folder
        candidate_batches = count(self.version + 1)
        batch = next(
            n
            for n in candidate_batches
            if not glob_status(self.spark, folder, f"*/*/batch={n}")
        )
        changed_tables = {change.table.name: change.table for change in self.pending}
        write_tasks = (
            partial(self._write_batch, table, batch)
            for table in changed_tables.values()
        )
        manifests = {**self.tables, **dict(run_concurrently(self.spark, write_tasks))}
        oldest_batch = min(
            (manifest.first_batch or batch for manifest in manifests.values()),
            default=batch,
        )
        abandoned = [
            n
            for n in (*self.abandoned, *range(self.version + 1, batch))
            if n > oldest_batch
        ]
        marker = {"tables": manifests, "notes": self.notes, "abandoned": abandoned}
        commit_marker(self.spark, folder, batch, marker, after=self.version)
        return self._as_of(batch, marker)

    @property
    def writable_folder(self) -> str:
        """The folder this snapshot writes to. Raises ``ValueError`` for a read-only dump."""
        if self.folder is None:
            raise ValueError(
                "a dump is read-only; load or branch it into a folder of its own"
            )
        return self.folder

    def _as_of(self, version: int, marker: CommitMarker) -> Self:
        manifests = {
            name: TableManifest(*fields) for name, fields in marker["tables"].items()
        }
        snapshot_fields = marker | {"tables": manifests}
        return dataclasses.replace(
            self, version=version, pending=(), _scans={}, **snapshot_fields
        )

    def _with(
        self,
        replacements: Mapping[str, TableManifest],
        changes: list[_StagedChange],
        notes: Mapping,
    ) -> Self:
        retained_changes = (
            change for change in self.pending if change.table.name not in replacements
        )
        manifests = {**self.tables, **replacements}
        notes = {**self.notes, **notes}
        return dataclasses.replace(
            self, tables=manifests, notes=notes, pending=(*retained_changes, *changes)
        )

    def _changes(self, table: Table) -> list[_StagedChange]:
        return [change for change in self.pending if change.table.name == table.name]

    def _whole(self, table: Table, manifest: TableManifest) -> DataFrame:
        base_df = table.read(self.spark, *filter(None, [manifest.whole]))
        return base_df.select(*table.columns) if manifest.is_partitioned else base_df

    def _published(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if keys_df is None:
                return rows
            return joins.semi_join(rows, keys_df, table.key).select(*rows.columns)

        manifest = self.tables.get(table.name, TableManifest())
        base_df = filter_by_keys(self._whole(table, manifest))
        if manifest.first_batch is None:
            return base_df
        reader = self.spark.read.schema(
            f"{table.schema}, _rewrites boolean, batch bigint"
        )
        batch = F.col("batch")
        changes_df = filter_by_keys(
            reader.parquet(f"{self.folder}/{table.name}/changes")
        ).where(
            batch.between(manifest.first_batch, self.version)
            & ~batch.isin(list(self.abandoned))
        )
        if manifest.has_rewrites:
            rewrites_df = changes_df.where("_rewrites IS NOT FALSE")
            base_df, changes_df = _drop_superseded_rows(
                base_df, changes_df, rewrites_df, table.key
            )
        return base_df.unionByName(changes_df.drop("_rewrites", "batch")).select(
            *table.columns
        )

    def _write_batch(self, table: Table, batch: int) -> tuple[str, TableManifest]:
        changes = self._changes(table)
        manifest = self.tables.get(table.name, TableManifest())
        rewrites = [change for change in changes if change.kind != "append"]
        # Materialize so that sizes are known and small key sets join without shuffling the table.
        run_concurrently(self.spark, (change.compute for change in rewrites))
        existing_df = table.read(self.spark)
        if key_dfs := [change.keys for change in changes if change.needs_old_rows]:
            existing_df = _deduplicate_by_key(
                self._published(table, union_all(*key_dfs)), table.key
            )
        batch_df = _with_rewrite_flag(
            _apply_changes(changes, existing_df), rewrites, table.key
        )
        batch_df.write.parquet(f"{self.folder}/{table.name}/changes/batch={batch}")
        has_rewrites = manifest.has_rewrites or bool(rewrites)
        first_batch = manifest.first_batch or batch
        return table.name, manifest._replace(
            first_batch=first_batch, has_rewrites=has_rewrites
        )


def overwrite_table(rows: DataFrame, table: Table, folder: str) -> DataFrame:
    """Overwrite the table with ``rows``, publish it and return the published data."""
    snapshot = Snapshot.open(rows.sparkSession, folder)
    return snapshot.stage(replace={table: rows}).publish().read(table)


def _write_base_table(
    folder: str, table: Table, rows: DataFrame
) -> tuple[str, TableManifest]:
    path = qualify_path(
        rows.sparkSession, f"{folder}/{table.name}/whole-{uuid.uuid4().hex}"
    )
    partition_columns = [name for name in table.folders if name in rows.columns]
    table.conform(rows, also=partition_columns).write.partitionBy(
        *partition_columns
    ).parquet(path, compression="zstd")
    return table.name, TableManifest(path, is_partitioned=bool(partition_columns))


def _with_rewrite_flag(
    rows: DataFrame, rewrites: list[_StagedChange], key_columns: Sequence[str]
) -> DataFrame:
    """Add a ``_rewrites`` column flagging rows whose key was written by an update or merge."""
    if not rewrites:
        return rows.withColumn("_rewrites", F.lit(False))
    keys_df = union_all(*(change.keys for change in rewrites)).distinct()
    keys_df = keys_df.select(F.struct(*key_columns).alias("_key"))
    joined_df = rows.join(keys_df, F.struct(*key_columns) == F.col("_key"), "left")
    return joined_df.withColumn("_rewrites", F.isnotnull("_key")).drop("_key")


def _drop_superseded_rows(
    base_df: DataFrame,
    changes_df: DataFrame,
    rewrites_df: DataFrame,
    key_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the base rows and change rows that no later batch has superseded.

    Only keys are aggregated, so predicate pushdown and column pruning still apply to both scans.
    """
    latest_rewrites_df = (
        rewrites_df.groupBy(*key_columns)
        .max("batch")
        .toDF(*(f"_{name}" for name in (*key_columns, "batch")))
    )
    join_conditions = [F.col(name) == F.col(f"_{name}") for name in key_columns]
    null_safe_conditions = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_columns
    ]
    return (
        base_df.join(latest_rewrites_df, join_conditions, "left_anti"),
        changes_df.join(
            latest_rewrites_df,
            [*null_safe_conditions, F.expr("batch < _batch")],
            "left_anti",
        ),
    )


def _deduplicate_by_key(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, since an unvalidated dump may contain duplicate keys."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*key_columns)
    )
    return rows.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")


def _apply_changes(changes: list[_StagedChange], rows: DataFrame) -> DataFrame:
    return reduce(lambda acc, change: change.applied_to(acc), changes, rows)


def _get_changed_entries(new: Mapping, old: Mapping) -> dict:
    return {name: value for name, value in new.items() if value != old.get(name)}

"""The ledger's tables and the common views used by most jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.stock import done_quantity
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.files import exists, qualify_path
from tillbook.sources.periods import Periods
from tillbook.sources.snapshot import Snapshot, TableManifest
from tillbook.sources.tables import DUMP_TABLES, LEDGER_TABLES, Table

IS_BOOKED = "state IN ('open', 'in_payment', 'paid')"
IS_REFUND = "type IN ('out_refund', 'in_refund')"

# The metadata key for the time zone that a load used to partition by month, and the pruning margin
# for other time zones. Any two time zones differ by less than two days.
FOLDER_ZONE = "folder_time_zone"
_ZONE_MARGIN = timedelta(days=2)


@dataclass(frozen=True)
class Ledger(Snapshot):
    """A snapshot of a retailer's accounting data.

    ``ledger["invoice"]`` returns a table as stored. The views rename ``id`` to an entity-specific
    join key, such as ``invoice_id``, so they can be joined by column name.
    """

    settings: Settings = DEFAULT_SETTINGS
    periods: Periods | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Ledger:
        """Open a published ledger, or a read-only dump with one ``<table>.parquet`` per table."""
        ledger = replace(super().open(spark, folder), settings=settings)
        if ledger.version:
            return ledger
        dump_manifests = {
            table.name: TableManifest(table.path_in(folder)) for table in DUMP_TABLES
        }
        return replace(ledger, folder=None, tables=dump_manifests)

    def branch(self, folder: str) -> Ledger:
        """Publish this snapshot as the first version of a new ledger that shares its data files.

        Unlike a load, this skips validation and copies only tables that have changed since their
        last full write. Tables missing from a dump start empty.
        """
        shared_manifests = {
            name: manifest._replace(whole=qualify_path(self.spark, manifest.whole))
            for name, manifest in self.tables.items()
            if manifest.whole and exists(self.spark, manifest.whole)
        }
        if not shared_manifests:
            raise FileNotFoundError("there is no ledger or dump to branch from")
        changed_tables = (
            self.table(name)
            for name, manifest in self.tables.items()
            if manifest.first_batch
        )
        new_ledger = replace(
            self, folder=folder, version=0, tables=shared_manifests, abandoned=()
        )
        return new_ledger.stage(
            replace={table: self.read(table) for table in changed_tables}
        ).publish()

    def narrowed(self, periods: Periods) -> Ledger:
        """Return a ledger whose reads prune the partitions of other companies and months.

        Reads include every row in ``periods`` but may include others, so queries must still apply
        their own filter.
        """
        # A staged update may move a row in from any partition, and holds only the columns it sets.
        return self if self.pending else replace(self, periods=periods, _scans={})

    def table(self, name: str) -> Table:
        """Look up a built-in table, or one that an import declared in the ledger's metadata."""
        return LEDGER_TABLES.get(name) or Table(name, *self.notes[f"table.{name}"])

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.table(name))

    def _whole(self, table: Table, manifest: TableManifest) -> DataFrame:
        if not (self.periods and manifest.is_partitioned):
            return super()._whole(table, manifest)
        is_same_zone = self.notes.get(FOLDER_ZONE) == self.settings.time_zone
        partition_filter = self.periods.in_folders(
            table, timedelta() if is_same_zone else _ZONE_MARGIN
        )
        df = replace(table, columns=table.columns | table.folders).read(
            self.spark, manifest.whole
        )
        return df.where(partition_filter).select(*table.columns)

    def _view(
        self, name: str, id_column: str, condition: str | None = None
    ) -> DataFrame:
        df = self[name].withColumnRenamed("id", id_column)
        return df.where(condition) if condition else df

    @cached_property
    def journals(self) -> DataFrame:
        """Payment methods and other journals, keyed by ``journal_id``."""
        return self._view("ledger_setup", "journal_id", "kind = 'journal'")

    @cached_property
    def backends(self) -> DataFrame:
        """Web shops, keyed by ``backend_id``."""
        return self._view("ledger_setup", "backend_id", "kind = 'backend'")

    @cached_property
    def partners(self) -> DataFrame:
        """Stores and suppliers, keyed by ``partner_id``."""
        return self._view("partner", "partner_id")

    @cached_property
    def products(self) -> DataFrame:
        """Product variants, keyed by ``product_id``."""
        return self._view("product", "product_id")

    @cached_property
    def orders(self) -> DataFrame:
        """Both sales and purchases, keyed by ``order_id``."""
        return self._view("trade_order", "order_id")

    @cached_property
    def sales(self) -> DataFrame:
        """Sales, keyed by ``sale_id``."""
        return self._view("trade_order", "sale_id", "kind = 'sale'")

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchases, keyed by ``purchase_id``."""
        return self._view("trade_order", "purchase_id", "kind = 'purchase'")

    @cached_property
    def sale_lines(self) -> DataFrame:
        """All order lines, with the sale join keys ``sale_line_id`` and ``sale_id``."""
        return self._view("order_line", "sale_line_id").withColumnRenamed(
            "order_id", "sale_id"
        )

    @cached_property
    def purchase_lines(self) -> DataFrame:
        """All order lines, with the purchase join keys ``purchase_line_id`` and ``purchase_id``."""
        lines = self._view("order_line", "purchase_line_id")
        return lines.withColumnRenamed("order_id", "purchase_id")

    @cached_property
    def confirmed_purchase_lines(self) -> DataFrame:
        """The lines of confirmed or closed purchases, with their ``supplier_id``."""
        confirmed = self.purchases.where("state IN ('purchase', 'done')")
        suppliers = confirmed.selectExpr("purchase_id", "partner_id AS supplier_id")
        return self.purchase_lines.join(suppliers, "purchase_id")

    @cached_property
    def done_moves(self) -> DataFrame:
        """Completed stock moves, keyed by ``move_id``, with the quantity moved as ``done_qty``."""
        moves = self._view("stock_move", "move_id", "state = 'done'")
        return moves.withColumn("done_qty", done_quantity())

    @cached_property
    def external_moves(self) -> DataFrame:
        """Completed moves into or out of the company, excluding transfers and stock counts."""
        return self.done_moves.where("direction IN ('incoming', 'outgoing')")

    @cached_property
    def invoices(self) -> DataFrame:
        """Invoices, vendor bills and refunds in any state, keyed by ``invoice_id``."""
        return self._view("invoice", "invoice_id")

    @cached_property
    def booked_invoices(self) -> DataFrame:
        """Invoices in a booked state: open, in payment or paid."""
        return self.invoices.where(IS_BOOKED)

    @cached_property
    def posted_payments(self) -> DataFrame:
        """Posted payments, keyed by ``payment_id``."""
        return self._view("payment", "payment_id", "state = 'posted'")

    @cached_property
    def payment_links(self) -> DataFrame:
        """Distinct pairs of a ``payment_id`` and an ``invoice_id`` that it settles."""
        return self["invoice_payment"].distinct()

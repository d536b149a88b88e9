"""Allocate IDs and document numbers for new ledger rows.

New rows are sorted by natural key and numbered sequentially after the maximum ID in use. IDs are
therefore contiguous, greater than all existing IDs, and stable when an interrupted run is retried.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillbook.operators.groups import union_all
from tillbook.operators.ordered import OrderedRows
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import FOREIGN_KEYS_BY_TARGET


@dataclass(frozen=True)
class IdSpace:
    """A named ID sequence and the (table, SQL expression) pairs that select its used IDs."""

    name: str
    uses: Sequence[Sequence[str]]


def table_id_space(table: str) -> IdSpace:
    """Return a table's ID space, including foreign keys so new IDs never match orphaned rows."""
    return IdSpace(
        table,
        [
            (table, "id"),
            *(fk.split(".") for fk in FOREIGN_KEYS_BY_TARGET.get(table, ())),
        ],
    )


def invoice_number_series(prefix: str) -> IdSpace:
    """Return the ID space for serials in invoice numbers of the form ``<prefix>/<serial>``."""
    serial_sql = f"try_cast(substr(number, {len(prefix) + 2}) AS bigint)"
    return IdSpace(
        prefix,
        [("invoice", f"IF(startswith(number, '{prefix}/'), {serial_sql}, NULL)")],
    )


PARTNER_IDS = table_id_space("partner")
PRODUCT_IDS = table_id_space("product")
SUPPLIER_INFO_IDS = table_id_space("supplier_info")
ORDER_IDS = table_id_space("trade_order")
ORDER_LINE_IDS = table_id_space("order_line")
MOVE_IDS = table_id_space("stock_move")
INVOICE_IDS = table_id_space("invoice")
INVOICE_LINE_IDS = table_id_space("invoice_line")
TEMPLATE_IDS = IdSpace(
    "template", [("product", "template_id"), ("supplier_info", "template_id")]
)
PICKING_IDS = IdSpace(
    "picking", [("stock_move", "picking_id"), ("stock_move", "reverses_id")]
)
GROUP_IDS = IdSpace("group", [("stock_move", "group_id")])

CUSTOMER_INVOICE_SERIES = invoice_number_series("AUTO-CI")
VENDOR_BILL_SERIES = invoice_number_series("AUTO-VB")
CREDIT_NOTE_SERIES = invoice_number_series("AUTO-CN")

ALL_ID_SPACES = (
    PARTNER_IDS,
    PRODUCT_IDS,
    TEMPLATE_IDS,
    SUPPLIER_INFO_IDS,
    ORDER_IDS,
    ORDER_LINE_IDS,
    MOVE_IDS,
    PICKING_IDS,
    GROUP_IDS,
    INVOICE_IDS,
    INVOICE_LINE_IDS,
    CUSTOMER_INVOICE_SERIES,
    VENDOR_BILL_SERIES,
    CREDIT_NOTE_SERIES,
)


def document_number_sql(series: IdSpace) -> str:
    """Return a SQL expression that formats the ``serial`` column as an invoice number."""
    return f"format_string('{series.name}/%08d', serial)"


class IdAllocator:
    """Allocates unused IDs for a ledger.

    Stage ``notes`` along with the new rows to persist the high-water marks in the ledger, so that
    its tables are scanned for maximum IDs only on first use.
    """

    def __init__(self, ledger: Ledger, *id_spaces: IdSpace) -> None:
        self._last = {
            space.name: ledger.notes.get(f"last_id.{space.name}") for space in id_spaces
        }
        spaces_to_scan = [
            space for space in id_spaces if self._last[space.name] is None
        ]
        if spaces_to_scan:
            self._last |= _scan_max_ids(ledger, spaces_to_scan)

    @property
    def notes(self) -> dict[str, int]:
        """The current high-water mark of each ID space, formatted as ledger notes."""
        return {f"last_id.{name}": last_id for name, last_id in self._last.items()}

    def assign(
        self, df: DataFrame, order_by: Sequence[Column | str], **columns: IdSpace
    ) -> DataFrame:
        """Assign sequential IDs to each named column, with rows sorted by ``order_by``."""
        return self.assign_sorted(OrderedRows.by(df, order_by), **columns)

    def assign_sorted(self, sorted_rows: OrderedRows, **columns: IdSpace) -> DataFrame:
        """Like ``assign``, but triggers no Spark job, so sorts can run concurrently beforehand."""
        numbered = sorted_rows.numbered("_position")
        id_exprs = {
            name: f"_position + {self._last[space.name]}"
            for name, space in columns.items()
        }
        for space in columns.values():
            self._last[space.name] += numbered.count
        assigned_df = numbered.with_columns(**id_exprs).rows.drop("_position")
        # limit(0) tells the optimizer the DataFrame is empty, so it can prune downstream joins.
        return assigned_df if numbered.count else assigned_df.limit(0)


def _scan_max_ids(ledger: Ledger, id_spaces: Sequence[IdSpace]) -> dict[str, int]:
    """Return the maximum ID per space, scanning each table once and reading only its ID columns."""

    def select_used_ids(table: str) -> DataFrame:
        id_exprs = (
            [expr for source, expr in space.uses if source == table]
            for space in id_spaces
        )
        max_exprs = (
            f"greatest({', '.join(['0L', '0L', *exprs])})" for exprs in id_exprs
        )
        return ledger[table].selectExpr(*max_exprs).toDF(*space_names)

    space_names = [space.name for space in id_spaces]
    tables = sorted({table for space in id_spaces for table, _ in space.uses})
    max_ids = union_all(*map(select_used_ids, tables)).groupBy().max().first()
    return {name: max_id or 0 for name, max_id in zip(space_names, max_ids)}

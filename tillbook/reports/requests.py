"""Request parameters and filters for each report."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import semi_join
from tillbook.sources.periods import Periods

# The IDs to filter by: either a list, where empty means no filter, or a DataFrame of any size
# with an ``id`` column, which filters even when empty.
IdFilter = Sequence[int] | DataFrame

# Display labels for invoice states. Stock reports always exclude cancelled invoices.
ACTIVE_STATUS_LABELS = {
    "draft": "Draft",
    "open": "Open",
    "in_payment": "In Payment",
    "paid": "Paid",
}
STATUS_LABELS = ACTIVE_STATUS_LABELS | {"cancel": "Cancelled"}


@dataclass(frozen=True, kw_only=True)
class ReportRequest:
    """A company, a direction and an inclusive local date range, where None means unbounded."""

    # Maps each supported direction to the label of its date range.
    DATE_LABELS: ClassVar[dict[str, str]]

    company: str
    direction: str
    date_from: date | None = None
    date_to: date | None = None

    def __post_init__(self) -> None:
        if self.direction not in self.DATE_LABELS:
            raise ValueError(f"direction must be one of {list(self.DATE_LABELS)}")

    @property
    def periods(self) -> Periods:
        """The requested company and date range."""
        return Periods([self.company], [(self.date_from, self.date_to)])


@dataclass(frozen=True, kw_only=True)
class PaymentRequest(ReportRequest):
    """A request for customer payments (``inbound``) or refunds paid to customers (``outbound``).

    ``orders`` and ``stores`` filter the report's seed payments, with stores matched on the payer.
    ``journals`` filters the final selection, so a payment it excludes is not deducted.
    """

    DATE_LABELS = {"inbound": "Payment Date", "outbound": "Refund Date"}

    direction: str = "inbound"
    orders: IdFilter = ()
    stores: IdFilter = ()
    journals: IdFilter = ()


@dataclass(frozen=True, kw_only=True)
class StockRequest(ReportRequest):
    """Base request for stock reports.

    If ``invoice_state`` is set, only invoices in that state are included, and moves without such
    an invoice are excluded.
    """

    invoice_state: str | None = None
    stores: IdFilter = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.invoice_state and self.invoice_state not in ACTIVE_STATUS_LABELS:
            raise ValueError(
                f"invoice_state must be one of {list(ACTIVE_STATUS_LABELS)}"
            )


@dataclass(frozen=True, kw_only=True)
class DeliveryRequest(StockRequest):
    """A request for shipments to customers (``outgoing``) or customer returns (``incoming``).

    ``stores`` filters the report's seed moves.
    """

    DATE_LABELS = {"outgoing": "Delivery Date", "incoming": "Return Date"}

    direction: str = "outgoing"


@dataclass(frozen=True, kw_only=True)
class ReceiptRequest(StockRequest):
    """A request for receipts from suppliers (``incoming``) or returns to them (``outgoing``).

    ``suppliers`` and ``products`` filter the report's seed moves. ``stores`` restricts the final
    selection to purchases made for those stores' sales.
    """

    DATE_LABELS = {"incoming": "Purchase Date", "outgoing": "Purchase Return Date"}

    direction: str = "incoming"
    suppliers: IdFilter = ()
    products: IdFilter = ()


def is_filter_active(ids: IdFilter) -> bool:
    """Return whether the filter applies, i.e. ``ids`` is a DataFrame or a non-empty sequence."""
    return isinstance(ids, DataFrame) or len(ids) > 0


def filter_by_ids(df: DataFrame, column: str, ids: IdFilter) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``, or all rows if the filter is inactive."""
    if isinstance(ids, DataFrame):
        return semi_join(df, ids.selectExpr(f"id AS {column}"), column)
    return df.where(F.col(column).isin(*ids)) if is_filter_active(ids) else df

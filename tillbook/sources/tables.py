"""Declared schemas for the ledger and the raw feed. Schemas are never inferred from files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import MONEY, PRICE, RATE
from tillbook.functions.stock import QUANTITY

ID = "bigint"
TEXT = "string"
FLAG = "boolean"
DATE = "date"
TIME = "timestamp_ntz"
TAXES = "array<decimal(7,4)>"
COMPANY_FOLDER = "of_company"
MONTH_FOLDER = "of_month"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        columns: Spark types by column name.
        key: the primary key columns.
        required: additional non-nullable columns.
        cluster_by: the columns that a load sorts by, so that filters can skip files.
        dated_by: the date or UTC timestamp column used to partition by local month, if any.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ("id",)
    required: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def folders(self) -> dict[str, str]:
        """The partition columns that a load adds, with their types."""
        company_partition = {COMPANY_FOLDER: TEXT} if "company" in self.columns else {}
        return company_partition | {MONTH_FOLDER: "int"} if self.dated_by else {}

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, dump_folder: str) -> str:
        """Return the path of this table's Parquet file or folder within a dump."""
        return f"{dump_folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, *paths: str, **options: str) -> DataFrame:
        """Read Parquet files or folders, or return an empty DataFrame if no paths are given."""
        if not paths:
            return self.conform(spark.range(0).select()).limit(0)
        return spark.read.schema(self.schema).options(**options).parquet(*paths)

    def conform(
        self, df: DataFrame, fill: bool = True, also: Sequence[str] = ()
    ) -> DataFrame:
        """Cast ``df`` to this table's schema, adding missing columns as nulls if ``fill``."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
                if fill or name in input_columns
            ),
            *also,
        )


LEDGER_SETUP = Table(
    "ledger_setup",
    {
        "id": ID,
        "kind": TEXT,
        "name": TEXT,
        "journal_type": TEXT,
        "company_name": TEXT,
        "payment_kind": TEXT,
        "company": TEXT,
        "sale_partner_id": ID,
        "coupon_product_id": ID,
        "last_fetch_product_ts": TIME,
        "last_fetch_order_ts": TIME,
    },
    required=("kind", "name"),
)

PARTNER = Table(
    "partner",
    {
        "id": ID,
        "ref": TEXT,
        "name": TEXT,
        "is_customer": FLAG,
        "is_supplier": FLAG,
        "company_type": TEXT,
        "backend_id": ID,
        "external_id": TEXT,
        "sync_ts": TIME,
    },
    required=("name", "is_customer", "is_supplier"),
)

PRODUCT = Table(
    "product",
    {
        "id": ID,
        "template_id": ID,
        "code": TEXT,
        "name": TEXT,
        "list_price": PRICE,
        "cost": PRICE,
        "uom": TEXT,
        "invoice_policy": TEXT,
        "purchase_ok": FLAG,
        "routes": "array<string>",
        "sale_taxes": TAXES,
        "purchase_taxes": TAXES,
        "source_supplier_id": TEXT,
        "backend_id": ID,
        "external_id": TEXT,
        "sync_ts": TIME,
    },
    required=("template_id", "name", "uom", "purchase_ok"),
)

SUPPLIER_INFO = Table(
    "supplier_info",
    {
        "id": ID,
        "template_id": ID,
        "supplier_id": ID,
        "product_code": TEXT,
        "sequence": "int",
        "price": PRICE,
    },
    required=("template_id", "supplier_id"),
)

TRADE_ORDER = Table(
    "trade_order",
    {
        "id": ID,
        "kind": TEXT,
        "name": TEXT,
        "partner_id": ID,
        "company": TEXT,
        "currency": TEXT,
        "state": TEXT,
        "date_order": TIME,
        "origin": TEXT,
        "journal_id": ID,
        "unified_number": TEXT,
        "invoice_status": TEXT,
        "workflow_id": ID,
        "send_ts": TIME,
        "cancel_ts": TIME,
        "is_cancelled": FLAG,
        "backend_id": ID,
        "external_id": TEXT,
    },
    required=(
        "kind",
        "name",
        "partner_id",
        "company",
        "currency",
        "state",
        "is_cancelled",
    ),
    cluster_by=("kind", "date_order"),
    dated_by="date_order",
)

ORDER_LINE = Table(
    "order_line",
    {
        "id": ID,
        "order_id": ID,
        "product_id": ID,
        "name": TEXT,
        "quantity": QUANTITY,
        "price_unit": PRICE,
        "cost": PRICE,
        "date_planned": TIME,
    },
    required=("order_id", "product_id", "name", "quantity", "price_unit"),
)

STOCK_MOVE = Table(
    "stock_move",
    {
        "id": ID,
        "product_id": ID,
        "company": TEXT,
        "state": TEXT,
        "quantity": QUANTITY,
        "sale_line_id": ID,
        "purchase_line_id": ID,
        "group_id": ID,
        "group_sale_id": ID,
        "picking_id": ID,
        "direction": TEXT,
        "picking_state": TEXT,
        "partner_id": ID,
        "scheduled_ts": TIME,
        "order_id": ID,
        "reverses_id": ID,
        "move_lines": f"array<struct<lot:string,state:string,qty_done:{QUANTITY}>>",
    },
    required=("product_id", "company", "state", "quantity"),
    cluster_by=("scheduled_ts",),
    dated_by="scheduled_ts",
)

INVOICE = Table(
    "invoice",
    {
        "id": ID,
        "number": TEXT,
        "type": TEXT,
        "state": TEXT,
        "company": TEXT,
        "partner_id": ID,
        "origin": TEXT,
        "refund_invoice_id": ID,
        "date_invoice": DATE,
        "amount_total": MONEY,
        "currency": TEXT,
        "exchange_rate": RATE,
        "mid": TEXT,
    },
    required=("type", "state", "company", "amount_total", "currency"),
    cluster_by=("date_invoice",),
    dated_by="date_invoice",
)

INVOICE_LINE = Table(
    "invoice_line",
    {
        "id": ID,
        "invoice_id": ID,
        "product_id": ID,
        "sale_line_id": ID,
        "purchase_line_id": ID,
        "currency": TEXT,
        "quantity": QUANTITY,
        "price_unit": PRICE,
        "price_subtotal": MONEY,
        "price_total": MONEY,
    },
    required=("invoice_id", "quantity", "price_unit", "price_subtotal", "price_total"),
)

PAYMENT = Table(
    "payment",
    {
        "id": ID,
        "state": TEXT,
        "payment_type": TEXT,
        "journal_id": ID,
        "partner_id": ID,
        "payment_date": DATE,
        "amount": MONEY,
        "currency": TEXT,
        "exchange_rate": RATE,
        "create_ts": TIME,
    },
    required=(
        "state",
        "payment_type",
        "journal_id",
        "payment_date",
        "amount",
        "currency",
        "create_ts",
    ),
    cluster_by=("payment_date",),
    dated_by="payment_date",
)

INVOICE_PAYMENT = Table(
    "invoice_payment",
    {"invoice_id": ID, "payment_id": ID},
    key=("invoice_id", "payment_id"),
)

RESPONSE_FIELDS = {
    "run_id": ID,
    "backend_id": ID,
    "entity": TEXT,
    "page": "int",
    "external_id": TEXT,
    "ingest_ts": TIME,
    "http_status": "int",
    "body": TEXT,
}
FEED_RESPONSE = Table(
    "feed_response",
    {"id": ID, **RESPONSE_FIELDS},
    required=("run_id", "backend_id", "entity", "ingest_ts", "http_status"),
)

# One table per entity, mapping a shop's external key to its ledger row and source response.
BINDINGS = {
    entity: Table(
        f"{entity}_binding",
        {
            "backend_id": ID,
            "external_id": TEXT,
            "ledger_id": ID,
            "response_id": ID,
            "ingest_ts": TIME,
            "created_on": DATE,
            "updated_on": DATE,
        },
        key=("backend_id", "external_id"),
    )
    for entity in ("supplier", "item", "order")
}

# Maps each imported sale line to its element in the shop's order. Coupons have no external line id.
LINE_BINDING = Table(
    "order_line_binding",
    {
        "backend_id": ID,
        "external_id": TEXT,
        "line_no": "int",
        "line_external_id": TEXT,
        "order_line_id": ID,
    },
    key=("order_line_id",),
)

# The size of every listing page imported so far, null if unreadable. Pages from a single poll may
# arrive across several batches.
LISTING_PAGE = Table(
    "listing_page",
    {
        "response_id": ID,
        "run_id": ID,
        "backend_id": ID,
        "entity": TEXT,
        "page": "int",
        "ingest_ts": TIME,
        "size": "int",
    },
    key=("response_id",),
    cluster_by=("run_id",),
)

KEY_FIELDS = {"backend_id": ID, "entity": TEXT, "external_id": TEXT}

# Keys whose most recent by-key import failed.
UNREPAIRED_KEY = Table(
    "unrepaired_key", KEY_FIELDS | {"reason": TEXT}, key=tuple(KEY_FIELDS)
)

# Responses that could not be processed, stored in full for inspection and reprocessing.
QUARANTINE = Table(
    "quarantine",
    {"response_id": ID, **RESPONSE_FIELDS, "reason": TEXT},
    key=("response_id", "reason"),
)

# The feed files processed by each import run, per shop. A null backend_id means all shops.
IMPORTED_FILE = Table(
    "imported_file",
    {"run_no": "int", "file": TEXT, "backend_id": ID},
    key=("run_no", "file", "backend_id"),
)

# The action taken and the number of new records, per import run and key.
IMPORT_LOG = Table(
    "import_log",
    {
        "run_no": "int",
        **KEY_FIELDS,
        "action": TEXT,
        "ledger_id": ID,
        "new_records": "bigint",
    },
    key=("run_no", *KEY_FIELDS),
    cluster_by=("run_no",),
)

DUMP_TABLES = (
    LEDGER_SETUP,
    PARTNER,
    PRODUCT,
    SUPPLIER_INFO,
    TRADE_ORDER,
    ORDER_LINE,
    STOCK_MOVE,
    INVOICE,
    INVOICE_LINE,
    PAYMENT,
    INVOICE_PAYMENT,
)
IMPORT_TABLES = (
    *BINDINGS.values(),
    LINE_BINDING,
    LISTING_PAGE,
    UNREPAIRED_KEY,
    QUARANTINE,
    IMPORTED_FILE,
    IMPORT_LOG,
)
LEDGER_TABLES = {table.name: table for table in (*DUMP_TABLES, *IMPORT_TABLES)}

# Foreign key columns by referenced table. Referential integrity is not guaranteed.
FOREIGN_KEYS_BY_TARGET = {
    "ledger_setup": [
        "trade_order.journal_id",
        "trade_order.workflow_id",
        "payment.journal_id",
    ],
    "partner": [
        "ledger_setup.sale_partner_id",
        "supplier_info.supplier_id",
        "trade_order.partner_id",
        "stock_move.partner_id",
        "invoice.partner_id",
        "payment.partner_id",
    ],
    "product": [
        "ledger_setup.coupon_product_id",
        "order_line.product_id",
        "stock_move.product_id",
        "invoice_line.product_id",
    ],
    "trade_order": [
        "order_line.order_id",
        "stock_move.order_id",
        "stock_move.group_sale_id",
    ],
    "order_line": [
        "stock_move.sale_line_id",
        "stock_move.purchase_line_id",
        "invoice_line.sale_line_id",
        "invoice_line.purchase_line_id",
    ],
    "invoice": [
        "invoice.refund_invoice_id",
        "invoice_line.invoice_id",
        "invoice_payment.invoice_id",
    ],
    "payment": ["invoice_payment.payment_id"],
}

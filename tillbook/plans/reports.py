"""Plans for the reconciliation reports and their underlying datasets."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.groups import union_all
from tillbook.plans.close import COMPANY, HALF_YEAR_END, HALF_YEAR_START
from tillbook.reports import (
    billing,
    deliveries,
    filters,
    payments,
    receipts,
    supplier_codes,
)
from tillbook.reports.exporting import export_report
from tillbook.reports.layouts import PAYMENT_LAYOUT
from tillbook.reports.lineage import store_invoice_sales
from tillbook.reports.month_end import publish_reports
from tillbook.reports.requests import (
    DeliveryRequest,
    PaymentRequest,
    ReceiptRequest,
    ReportRequest,
)
from tillbook.session import new_scratch_folder
from tillbook.sources.export import read_export
from tillbook.sources.ledger import Ledger
from tillbook.sources.load import load_ledger, read_dump

HALF_YEAR_PARAMS = {
    "company": COMPANY,
    "date_from": HALF_YEAR_START,
    "date_to": HALF_YEAR_END,
}


def payment_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the half year's customer payments together with their refunds."""
    return _export_to_scratch(
        Ledger.open(spark, data_folder), PaymentRequest(**HALF_YEAR_PARAMS)
    )


def refund_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the half year's refunds together with the payments on the original invoices."""
    request = PaymentRequest(direction="outbound", **HALF_YEAR_PARAMS)
    return _export_to_scratch(Ledger.open(spark, data_folder), request)


def payment_report_filtered(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export corporate customers' card and payment slip payments on open sales orders."""
    ledger = Ledger.open(spark, data_folder)
    request = PaymentRequest(
        company=COMPANY,
        orders=ledger["trade_order"].where("kind = 'sale' AND state = 'sale'"),
        stores=_get_company_partners(ledger),
        journals=_get_shop_journals(ledger),
    )
    return _export_to_scratch(ledger, request)


def payment_report_export(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the half year's payment report and read the files back as string columns."""
    folder = new_scratch_folder(spark, "report")
    export_report(
        Ledger.open(spark, data_folder), PaymentRequest(**HALF_YEAR_PARAMS), folder
    )
    return read_export(spark, PAYMENT_LAYOUT, folder)


def payment_details(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all posted payments joined to the invoices they settle."""
    return payments.payment_details(Ledger.open(spark, data_folder))


def invoice_order_lineage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the mapping from each invoice to its originating sale."""
    return store_invoice_sales(
        Ledger.open(spark, data_folder), new_scratch_folder(spark, "lineage")
    )


def delivery_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the half year's shipments together with their returns."""
    return _export_to_scratch(
        Ledger.open(spark, data_folder), DeliveryRequest(**HALF_YEAR_PARAMS)
    )


def customer_return_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the half year's customer returns together with the original shipments."""
    request = DeliveryRequest(direction="incoming", **HALF_YEAR_PARAMS)
    return _export_to_scratch(Ledger.open(spark, data_folder), request)


def delivery_report_filtered(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export all paid deliveries to corporate customers."""
    ledger = Ledger.open(spark, data_folder)
    request = DeliveryRequest(
        company=COMPANY, invoice_state="paid", stores=_get_company_partners(ledger)
    )
    return _export_to_scratch(ledger, request)


def receipt_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the half year's receipts together with their returns."""
    return _export_to_scratch(
        Ledger.open(spark, data_folder), ReceiptRequest(**HALF_YEAR_PARAMS)
    )


def supplier_return_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the half year's returns to suppliers together with the original receipts."""
    request = ReceiptRequest(direction="outgoing", **HALF_YEAR_PARAMS)
    return _export_to_scratch(Ledger.open(spark, data_folder), request)


def receipt_report_filtered(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export receipts that have an open bill, a product code and a corporate store and supplier."""
    ledger = Ledger.open(spark, data_folder)
    request = ReceiptRequest(
        company=COMPANY,
        invoice_state="open",
        stores=_get_company_partners(ledger),
        suppliers=_get_company_partners(ledger),
        products=ledger["product"].where("code IS NOT NULL"),
    )
    return _export_to_scratch(ledger, request)


def month_end_reports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Partition the ledger by company and month, and publish the three reports for each partition.

    Returns the union of all reports, projected to their main columns.
    """
    ledger = load_ledger(
        spark, read_dump(spark, data_folder), new_scratch_folder(spark, "ledger")
    )
    published = publish_reports(ledger, new_scratch_folder(spark, "reports"))

    def select_columns(
        report: str, source_id: str, flag: str, amount: str, *extra_columns: str
    ) -> DataFrame:
        return published[report].selectExpr(
            f"'{report}' AS report",
            "company",
            "month",
            "row_no",
            f"{source_id} AS source_id",
            "order_number",
            "invoice_number",
            f"{flag} AS flag",
            f"{amount} AS amount_jpy",
            *extra_columns,
        )

    residuals = ("residual", "residual_jpy")
    return union_all(
        select_columns(
            "payment", "payment_id", "payment_flag", "payment_amount_jpy", *residuals
        ),
        select_columns("delivery", "move_id", "invoice_flag", "amount_jpy", "line_no"),
        select_columns("receipt", "move_id", "invoice_flag", "amount_jpy"),
    )


def delivery_details(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all completed customer shipments and returns."""
    return deliveries.delivery_details(Ledger.open(spark, data_folder))


def receipt_details(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all completed supplier receipts and returns."""
    return receipts.receipt_details(Ledger.open(spark, data_folder))


def sale_line_billing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the invoiced and credited totals of each sale line."""
    return billing.sale_line_billing(Ledger.open(spark, data_folder))


def purchase_line_billing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the billed and refunded totals of each purchase line."""
    return billing.purchase_line_billing(Ledger.open(spark, data_folder))


def supplier_product_codes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the supplier product codes for each product template."""
    return supplier_codes.supplier_product_codes(Ledger.open(spark, data_folder))


def report_filter_candidates(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the values available as report filters."""
    return filters.filter_candidates(Ledger.open(spark, data_folder))


def report_filter_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the filter summary lines of the three reports when filtered to the web shops."""
    ledger = Ledger.open(spark, data_folder)
    store_ids = _collect_ids(ledger.backends.selectExpr("sale_partner_id AS id"))
    shop_params = {
        "company": COMPANY,
        "date_from": HALF_YEAR_START,
        "stores": store_ids,
    }
    requests = {
        "payment": PaymentRequest(
            journals=_collect_ids(_get_shop_journals(ledger)), **shop_params
        ),
        "delivery": DeliveryRequest(invoice_state="paid", **shop_params),
        "receipt": ReceiptRequest(**shop_params),
    }
    summaries = (
        filters.filter_summary(ledger, request).selectExpr(
            f"'{report}' AS report", "line_no", "label", "value"
        )
        for report, request in requests.items()
    )
    return union_all(*summaries)


def _export_to_scratch(ledger: Ledger, request: ReportRequest) -> DataFrame:
    return export_report(ledger, request, new_scratch_folder(ledger.spark, "report"))


def _get_company_partners(ledger: Ledger) -> DataFrame:
    return ledger["partner"].where("company_type = 'company'")


def _get_shop_journals(ledger: Ledger) -> DataFrame:
    return ledger["ledger_setup"].where("kind = 'journal' AND payment_kind IS NOT NULL")


def _collect_ids(setup_rows: DataFrame) -> list[int]:
    """Collect non-null ids to the driver. The setup table has only one row per journal or shop."""
    return [row.id for row in setup_rows.select("id").dropna().collect()]

"""Validate invoice totals and numbering, and sample invoices for auditing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.functions.money import MONEY_TOTAL
from tillbook.operators.groups import union_all
from tillbook.operators.ordered import OrderedRows, lag_row
from tillbook.sources.ledger import Ledger


def find_total_mismatches(ledger: Ledger) -> DataFrame:
    """Find invoices with no lines, or whose lines differ from the header in total or currency.

    These cause discrepancies between the payment report, which reads headers, and the stock
    reports, which read lines.
    """
    line_currency = F.coalesce("currency", F.lit(ledger.settings.home_currency))
    line_totals = (
        ledger["invoice_line"]
        .groupBy("invoice_id", line_currency.alias("line_currency"))
        .agg(F.expr("count(*) AS lines"), F.expr("sum(price_total) AS amount"))
    )
    currency_mismatch_count = total(
        "lines", "bigint", where="line_currency != currency"
    )
    return (
        ledger.invoices.where("state != 'cancel'")
        .join(line_totals, "invoice_id", "left")
        .groupBy("invoice_id", "amount_total")
        .agg(
            total("lines", "bigint").alias("line_count"),
            total("amount", MONEY_TOTAL).alias("lines_total"),
            (F.col("amount_total") - total("amount", MONEY_TOTAL))
            .cast(MONEY_TOTAL)
            .alias("difference"),
            currency_mismatch_count.alias("other_currency_lines"),
        )
        .where("line_count = 0 OR difference != 0 OR other_currency_lines > 0")
        .drop("amount_total")
    )


def find_numbering_gaps(ledger: Ledger) -> DataFrame:
    """Find gaps and duplicates within each series of ``<series>/<serial>`` invoice numbers."""
    serial_counts = (
        ledger.invoices.where(r"number RLIKE r'/[0-9]{1,18}\z'")
        .selectExpr("number", "substring_index(number, '/', -1) AS digits")
        .groupBy(
            F.expr("left(number, length(number) - length(digits) - 1) AS series"),
            F.expr("CAST(digits AS bigint) AS serial"),
        )
        .count()
    )
    ordered_serials = (
        OrderedRows.by(serial_counts, ["serial"], per="series")
        .scan(before=lag_row("serial"))
        .with_columns(expected="before.serial + 1")
    )
    findings_sql = """stack(2, expected, serial - 1, 'gap', 0L, serial, serial, 'repeat', count)
                  AS (first_serial, last_serial, finding, invoice_count)"""
    return ordered_serials.rows.selectExpr("series", findings_sql).where(
        "first_serial <= last_serial AND invoice_count != 1"
    )


def draw_audit_sample(
    ledger: Ledger, per_stratum: int = 50, large_amount: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Return all large booked invoices and a random sample of the rest per company and type.

    ``weight`` is the number of invoices a row represents. Sampling uses a seeded hash of the id,
    so it is deterministic regardless of row order or partitioning.
    """
    strata_cols = ["company", "type"]
    should_convert = (F.col("currency") != ledger.settings.home_currency) & F.expr(
        "exchange_rate > 0"
    )
    home_amount = F.col("amount_total") * F.when(
        should_convert, F.col("exchange_rate")
    ).otherwise(1)
    invoices = ledger.booked_invoices.select(
        "invoice_id", *strata_cols, (home_amount >= large_amount).alias("is_large")
    )
    small_invoices = invoices.where("NOT is_large")

    # Spark pushes the row_number limit down to each task before the shuffle.
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64(F.lit(seed), "invoice_id"), "invoice_id"
    )
    sampled_invoices = (
        small_invoices.withColumn("draw", F.row_number().over(sample_window))
        .where(F.col("draw") <= per_stratum)
        .join(small_invoices.groupBy(*strata_cols).count(), strata_cols)
        .selectExpr(*invoices.columns, f"count / least(count, {per_stratum}) AS weight")
    )
    return union_all(
        invoices.where("is_large").withColumn("weight", F.lit(1.0)), sampled_invoices
    )

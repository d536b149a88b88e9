"""Find broken references that drop rows from reports or leave them without a parent order."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.stock import has_done_line
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lookup
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import FOREIGN_KEYS_BY_TARGET


def check_referential_integrity(ledger: Ledger) -> DataFrame:
    """Count null and dangling references for each foreign key column of a non-empty table.

    A table's ids and the foreign keys referencing them are unioned and aggregated by id, with one
    counter per foreign key. Each task therefore holds one small row per id, however often it is
    referenced, and no sort or join is needed.
    """

    def check_foreign_keys(target_table: str, foreign_keys: list[str]) -> DataFrame:
        sources = [name.split(".") for name in (f"{target_table}.id", *foreign_keys)]
        id_dfs = (
            ledger[table].selectExpr(f"{column} AS id", f"{i} AS source")
            for i, (table, column) in enumerate(sources)
        )
        count_exprs = (
            F.expr(f"count_if(source = {i}) AS uses_{i}") for i in range(len(sources))
        )
        is_missing = "id IS NOT NULL AND uses_0 = 0"
        totals_sql = ", ".join(
            f"""struct('{foreign_key}' AS link,
                       sum(uses_{i}) AS row_count,
                       sum(IF(id IS NULL, uses_{i}, 0)) AS null_rows,
                       sum(IF({is_missing}, uses_{i}, 0)) AS dangling_rows,
                       min(IF({is_missing} AND uses_{i} > 0, id, NULL)) AS first_missing_id)"""
            for i, foreign_key in enumerate(foreign_keys, 1)
        )
        counts_by_id = union_all(*id_dfs).groupBy("id").agg(*count_exprs)
        return counts_by_id.selectExpr(f"array({totals_sql}) AS links").selectExpr(
            "inline(links)"
        )

    results = (
        check_foreign_keys(target_table, foreign_keys)
        for target_table, foreign_keys in FOREIGN_KEYS_BY_TARGET.items()
    )
    return union_all(*results).where("row_count > 0")


def find_unreportable_deliveries(ledger: Ledger) -> DataFrame:
    """Find completed customer moves that are excluded from every delivery report.

    ``reason`` is the first check that the move fails.
    """

    def select_with_flag(
        df: DataFrame, join_key: str, flag_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.selectExpr(join_key, f"true AS {flag_col}", *extra_cols)

    orders = select_with_flag(
        ledger.orders, "order_id", "has_order", "journal_id"
    ).join(
        select_with_flag(ledger.journals, "journal_id", "has_journal"),
        "journal_id",
        "left",
    )
    lines = ledger["order_line"].selectExpr("id AS sale_line_id", "order_id")
    lines = lines.join(orders, "order_id")
    sale_groups = ledger.done_moves.where("group_sale_id IS NOT NULL")
    reason_sql = """CASE WHEN picking_id IS NULL THEN 'no_picking'
                     WHEN group_id IS NULL THEN 'no_group'
                     WHEN NOT has_done_line THEN 'no_done_line'
                     WHEN has_product IS NULL THEN 'no_product'
                     WHEN has_partner IS NULL THEN 'no_partner'
                     WHEN has_order IS NULL THEN 'no_order'
                     WHEN has_journal IS NULL THEN 'no_journal'
                     WHEN has_sale IS NULL THEN 'no_sale_group' END"""
    return (
        ledger.done_moves.where("sale_line_id IS NOT NULL")
        .withColumn("has_done_line", has_done_line())
        .join(
            select_with_flag(ledger.products, "product_id", "has_product"),
            "product_id",
            "left",
        )
        .join(
            select_with_flag(ledger.partners, "partner_id", "has_partner"),
            "partner_id",
            "left",
        )
        .join(lines, "sale_line_id", "left")
        .transform(
            lookup,
            select_with_flag(sale_groups, "group_id", "has_sale").distinct(),
            "group_id",
        )
        .selectExpr("move_id", f"{reason_sql} AS reason", "done_qty AS quantity")
        .where("reason IS NOT NULL")
    )


def find_unresolved_origins(ledger: Ledger) -> DataFrame:
    """Find customer invoices and purchases whose origin does not match exactly one sale name.

    ``finding`` is ``ambiguous`` if several sales have that name, ``repairable`` if any match after
    splitting the origin on commas and normalizing case, character width and surrounding spaces,
    and ``unknown`` otherwise. ``sale_id`` is the lowest candidate id.
    """
    candidate_aggs = [
        F.expr("count(*) AS candidate_count"),
        F.expr("min(sale_id) AS sale_id"),
    ]
    candidates_by_name = ledger.sales.groupBy(F.expr("name AS origin")).agg(
        *candidate_aggs
    )
    normalized_sales = ledger.sales.selectExpr(
        "sale_id", f"{_normalize_name_sql('name')} AS piece"
    )
    candidates_by_token = normalized_sales.groupBy("piece").agg(*candidate_aggs)

    document_keys = ["document_kind", "document_id"]
    invoices = ledger.invoices.where("type = 'out_invoice'")
    documents = union_all(
        invoices.selectExpr(
            "'invoice' AS document_kind", "invoice_id AS document_id", "origin"
        ),
        ledger.purchases.selectExpr(
            "'purchase' AS document_kind", "purchase_id AS document_id", "origin"
        ),
    )
    with_candidates = lookup(
        documents.where("origin != ''"), candidates_by_name, "origin"
    )
    ambiguous = with_candidates.where("candidate_count > 1").withColumn(
        "finding", F.lit("ambiguous")
    )

    tokens_sql = (
        f"transform(split(origin, ','), piece -> {_normalize_name_sql('piece')})"
    )
    unmatched = (
        with_candidates.where("candidate_count IS NULL")
        .selectExpr(
            *document_keys, f"array_remove(array_distinct({tokens_sql}), '') AS pieces"
        )
        .selectExpr(*document_keys, "explode_outer(pieces) AS piece")
        .transform(lookup, candidates_by_token, "piece")
        .groupBy(*document_keys)
        .agg(
            F.expr("coalesce(sum(candidate_count), 0) AS candidate_count"),
            candidate_aggs[1],
        )
        .withColumn(
            "finding", F.expr("IF(candidate_count > 0, 'repairable', 'unknown')")
        )
    )
    findings = union_all(ambiguous, unmatched)
    return findings.select(*document_keys, "finding", "candidate_count", "sale_id")


def _normalize_name_sql(expr: str) -> str:
    """Build SQL that normalizes a name to NFKC, uppercases ASCII letters and trims spaces."""
    # ICU ships with Spark, so this stays in the JVM. ASCII text is already normalized.
    nfkc_sql = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {expr}, true)"
    normalized_sql = f"IF(octet_length({expr}) = length({expr}), {expr}, {nfkc_sql})"
    return (
        f"trim(translate({normalized_sql}, '{ascii_lowercase}', '{ascii_uppercase}'))"
    )

"""Load a dump into a published ledger, with validation before and control totals after."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.functions.dates import format_month
from tillbook.functions.stock import QUANTITY_TOTAL, done_quantity
from tillbook.operators.groups import union_all
from tillbook.session import run_concurrently
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.ledger import FOLDER_ZONE, Ledger
from tillbook.sources.markers import read_latest_marker
from tillbook.sources.periods import local_partition_date, with_partition_columns
from tillbook.sources.tables import DUMP_TABLES, Table


class LoadError(ValueError):
    """The source data failed schema or constraint validation. Nothing was published."""


def read_dump(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    """Read the tables of a dump using their declared schemas.

    Raises:
        LoadError: if a column is missing from the files or has the wrong type. Without this
            check, reading with a declared schema would fill a missing column with nulls.
    """

    def read_with_inferred_schema(table: Table) -> DataFrame:
        return spark.read.option("mergeSchema", True).parquet(table.path_in(folder))

    inferred_dfs = run_concurrently(
        spark, (partial(read_with_inferred_schema, table) for table in DUMP_TABLES)
    )
    _validate_schemas(dict(zip(DUMP_TABLES, inferred_dfs)))
    return {table: table.read(spark, table.path_in(folder)) for table in DUMP_TABLES}


def load_ledger(
    spark: SparkSession,
    tables: Mapping[Table, DataFrame],
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Ledger:
    """Publish ``tables`` as the next version of ``folder``, replacing all previous contents.

    The tables may come from ``read_dump`` or any other source, such as a database over JDBC. Dated
    tables are partitioned by month and, if they have a company column, by company.

    Raises:
        LoadError: on a missing or mistyped column, a duplicate id or a null in a required column.
    """
    _validate_schemas(tables)
    empty_ledger = Ledger(
        spark, folder, read_latest_marker(spark, folder)[0], settings=settings
    )
    ledger = _stage_overwrite(empty_ledger, tables)
    # Validate the written files, since they are what readers will see and are cheap to scan.
    violations_df = union_all(
        *(_find_constraint_violations(table, ledger.read(table)) for table in tables)
    )
    _raise_on_errors(
        [
            f"{rule} ({count})"
            for rule, count in violations_df.groupBy("rule").count().collect()
        ]
    )
    return ledger.publish()


def compact(ledger: Ledger) -> Ledger:
    """Compact the many files left by imports into a few sorted files and publish the result."""
    tables = {ledger.table(name): ledger[name] for name in ledger.tables}
    return _stage_overwrite(ledger, tables).publish()


def compute_control_totals(ledger: Ledger) -> DataFrame:
    """Return row counts and sums per table and month, for reconciliation with the source system."""
    amount_exprs = {
        "invoice": "amount_total",
        "invoice_line": "price_total",
        "payment": "amount",
        "order_line": "quantity",
        "stock_move": done_quantity(),
    }

    def compute_table_totals(table: Table) -> DataFrame:
        day = (
            local_partition_date(table, ledger.settings.time_zone)
            if table.dated_by
            else "date(NULL)"
        )
        name = table.name
        month = F.coalesce(format_month(day), F.lit(""))
        return (
            ledger[name]
            .groupBy(F.lit(name).alias("table_name"), month.alias("month"))
            .agg(
                F.expr("count(*) AS row_count"),
                total(amount_exprs.get(name, "0"), QUANTITY_TOTAL).alias(
                    "control_total"
                ),
            )
        )

    return union_all(*map(compute_table_totals, DUMP_TABLES))


def _stage_overwrite(ledger: Ledger, tables: Mapping[Table, DataFrame]) -> Ledger:
    time_zone = ledger.settings.time_zone

    def cluster_for_write(table: Table, df: DataFrame) -> DataFrame:
        """Range-sort so that a small partition gets one file and a large one spans many tasks."""
        sort_columns = dict.fromkeys([*table.folders, *table.cluster_by, *table.key])
        return (
            with_partition_columns(table, df, time_zone).orderBy(*sort_columns)
            if table.cluster_by
            else df
        )

    clustered_tables = {
        table: cluster_for_write(table, df) for table, df in tables.items()
    }
    return ledger.stage(replace=clustered_tables, notes={FOLDER_ZONE: time_zone})


def _validate_schemas(tables: Mapping[Table, DataFrame]) -> None:
    types_by_table = {table: dict(df.dtypes) for table, df in tables.items()}
    _raise_on_errors(
        [
            f"{table.name}.{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for table, actual_types in types_by_table.items()
            for name, expected_type in table.columns.items()
            if actual_types.get(name) != expected_type
        ]
    )


def _find_constraint_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return one row naming the violated ``rule`` for each disallowed null or duplicated id."""
    non_null_columns = (*table.key, *table.required)
    null_checks = ", ".join(
        f"IF({name} IS NULL, '{table.name}.{name} is null', NULL)"
        for name in non_null_columns
    )
    # Parquet stores null counts per row group, so this filter skips row groups without nulls.
    null_rows_df = df.where(" OR ".join(f"{name} IS NULL" for name in non_null_columns))
    null_violations_df = null_rows_df.selectExpr(
        f"explode(array({null_checks})) AS rule"
    ).dropna()
    if table.key != ("id",):
        return null_violations_df
    duplicate_ids_df = df.groupBy("id").count().where("count > 1")
    return null_violations_df.unionByName(
        duplicate_ids_df.selectExpr(f"'{table.name}.id is repeated' AS rule")
    )


def _raise_on_errors(errors: list[str]) -> None:
    if errors:
        raise LoadError("; ".join(sorted(errors)))

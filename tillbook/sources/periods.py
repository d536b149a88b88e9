"""Partition dated tables by company and local month, so that reports can prune partitions."""

import calendar
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import local_date, within_days, within_local_days
from tillbook.sources.tables import COMPANY_FOLDER, MONTH_FOLDER, TIME, Table

DateRange = tuple[date | None, date | None]


@dataclass(frozen=True)
class Periods:
    """A filter on companies and inclusive local date ranges. An empty sequence matches all."""

    companies: Sequence[str] = ()
    spans: Sequence[DateRange] = ()

    @classmethod
    def of_months(
        cls, companies: Sequence[str] = (), months: Sequence[str] = ()
    ) -> "Periods":
        """Create a filter for full calendar months, given as ``yyyy-MM``."""
        month_starts = (date.fromisoformat(f"{month}-01") for month in months)
        date_ranges = [
            (day, day.replace(day=calendar.monthrange(day.year, day.month)[1]))
            for day in month_starts
        ]
        return cls(companies, date_ranges)

    def has_company(self, column: str = "company") -> Column:
        """Return a predicate matching the selected companies."""
        return _any_of([F.col(column) == company for company in self.companies])

    def has_day(self, column: str) -> Column:
        """Return a predicate matching dates in any selected range."""
        return _any_of([within_days(column, *date_range) for date_range in self.spans])

    def has_time(self, column: str, time_zone: str) -> Column:
        """Return a predicate matching UTC timestamps whose local date is in any selected range."""
        return _any_of(
            [
                within_local_days(column, *date_range, time_zone)
                for date_range in self.spans
            ]
        )

    def in_folders(self, table: Table, margin: timedelta = timedelta()) -> Column:
        """Return a partition filter for these periods, extended by ``margin`` at both ends."""
        month = F.col(MONTH_FOLDER)

        def overlaps(start: date | None, end: date | None) -> Column:
            start_filter = (
                month >= _year_month(F.lit(start - margin)) if start else F.lit(True)
            )
            return (
                start_filter & (month <= _year_month(F.lit(end + margin)))
                if end
                else start_filter
            )

        companies = self.companies if COMPANY_FOLDER in table.folders else ()
        company_filters = [
            F.col(COMPANY_FOLDER) == safe_partition_value(F.lit(company))
            for company in companies
        ]
        return _any_of(company_filters) & _any_of(
            [overlaps(*date_range) for date_range in self.spans]
        )


def local_partition_date(table: Table, time_zone: str) -> Column:
    """Return the local date that determines a row's partition in a dated table."""
    is_timestamp = table.columns[table.dated_by] == TIME
    return (
        local_date(table.dated_by, time_zone) if is_timestamp else F.col(table.dated_by)
    )


def with_partition_columns(table: Table, df: DataFrame, time_zone: str) -> DataFrame:
    """Add the table's partition columns. Rows without a date go to the null month partition."""
    if COMPANY_FOLDER in table.folders:
        df = df.withColumn(COMPANY_FOLDER, safe_partition_value(F.col("company")))
    if MONTH_FOLDER in table.folders:
        df = df.withColumn(
            MONTH_FOLDER, _year_month(local_partition_date(table, time_zone))
        )
    return df


def safe_partition_value(text: Column) -> Column:
    """Return a partition value that is valid and distinct on any file system.

    Simple uppercase codes are kept as is. Other values are sanitized and given a hash suffix.
    """
    sanitized_prefix = F.regexp_replace(F.left(text, F.lit(16)), "[^A-Za-z0-9]", "_")
    hashed = F.concat_ws("-", sanitized_prefix, F.left(F.sha2(text, 256), F.lit(24)))
    return F.when(text.rlike(r"^[A-Z0-9_]{1,32}\z"), text).otherwise(hashed)


def _year_month(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def _any_of(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions) if conditions else F.lit(True)

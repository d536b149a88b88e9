"""Date and UTC timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import Expression, as_column

EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def epoch_micros(utc_ts: str) -> str:
    """Return SQL that converts a UTC timestamp to microseconds since the Unix epoch.

    ``timestampdiff`` and ``unix_micros`` would both interpret it in the session time zone.
    """
    return f"CAST(CAST({utc_ts} - {EPOCH} AS decimal(18,6)) * 1000000 AS bigint)"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_local(utc_ts: Expression, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), as_column(utc_ts))


def to_utc(local_ts: Expression, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to UTC."""
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), as_column(local_ts))


def local_date(utc_ts: Expression, time_zone: str) -> Column:
    """Return the local date of a UTC timestamp in ``time_zone``."""
    return F.to_date(to_local(utc_ts, time_zone))


def format_date(date_col: Expression, pattern: str) -> Column:
    """Format a date for reports, returning an empty string for null."""
    return F.coalesce(F.date_format(as_column(date_col), pattern), F.lit(""))


def format_month(date_col: Expression) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(as_column(date_col), "yyyy-MM")


def within_days(date_col: str, start: date | None, end: date | None) -> Column:
    """Check whether a date is in an inclusive range. A ``None`` bound leaves that side open."""
    in_range = F.lit(True)
    if start:
        in_range &= F.col(date_col) >= start
    if end:
        in_range &= F.col(date_col) <= end
    return in_range


def within_local_days(
    utc_ts: str, start: date | None, end: date | None, time_zone: str
) -> Column:
    """Check whether a UTC timestamp is in an inclusive range of local dates.

    Converts the bounds rather than the column to allow predicate pushdown to the Parquet scan.
    """

    def get_day_start_utc(day: date) -> Column:
        return to_utc(timestamp_ntz_literal(datetime.combine(day, time.min)), time_zone)

    in_range = F.lit(True)
    if start:
        in_range &= F.col(utc_ts) >= get_day_start_utc(start)
    if end:
        in_range &= F.col(utc_ts) < get_day_start_utc(end + timedelta(days=1))
    return in_range

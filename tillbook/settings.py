"""Business-specific ledger settings."""

from dataclasses import dataclass
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Settings:
    """Currency, time zone and date format settings for a ledger.

    Attributes:
        home_currency: the currency that the ``*_jpy`` columns are converted to.
        time_zone: the time zone of local dates and shop timestamps. Stored timestamps are UTC.
        date_pattern: the Spark datetime pattern used to format dates in reports.
    """

    home_currency: str = "JPY"
    time_zone: str = "Asia/Tokyo"
    date_pattern: str = "yyyy/MM/dd"

    def __post_init__(self) -> None:
        """Fail fast on an unknown time zone rather than partway through a job."""
        ZoneInfo(self.time_zone)


DEFAULT_SETTINGS = Settings()

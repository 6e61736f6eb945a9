"""A job's as-of timestamp and the cutoffs derived from it."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitloom.functions.dates import month_floor, shift_months


@dataclass(frozen=True)
class Clock:
    """The local as-of timestamp used to derive all of a job's cutoffs. Defaults to now.

    The clock only sets cutoffs. It does not filter out rows dated or loaded after ``as_of``.

    Attributes:
        as_of: Timezone-naive reference timestamp, consistent with the source timestamps.
        lookback_months: Number of full months to include before the current month.
        future_bookings_only: Whether to exclude bookings dated before ``as_of``.
            Otherwise, past bookings count as long as they are within the lookback window.
    """

    as_of: datetime = field(default_factory=datetime.now)
    lookback_months: int = 36
    future_bookings_only: bool = False

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a local time without a zone")
        if self.lookback_months < 1:
            raise ValueError("lookback_months must be at least 1")

    @property
    def now_sql(self) -> str:
        """The as-of timestamp as a SQL expression."""
        return f"timestamp_ntz '{self.as_of.isoformat()}'"

    @property
    def now(self) -> Column:
        """The as-of timestamp as a column expression."""
        return F.expr(self.now_sql)

    @property
    def lookback_start(self) -> Column:
        """Midnight on the first day of the earliest month in the lookback window."""
        return self.month_start(self.lookback_months)

    @property
    def bookings_start(self) -> Column:
        """The earliest appointment time for which a scheduled appointment counts as a booking."""
        return self.now if self.future_bookings_only else self.lookback_start

    def months_ago(self, months: int) -> Column:
        """Subtract months from the as-of timestamp, clamping the day to the end of the month."""
        return shift_months(self.now, -months)

    def month_start(self, months_back: int = 0) -> Column:
        """Return midnight on the first day of the as-of month or an earlier month."""
        return month_floor(self.now, months_back)

    def first_of_month(self, offset: int = 0) -> date:
        """Return the first day of the month ``offset`` months from ``as_of``, as a Python date."""
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - 1 + offset, 12)
        return date(year, month + 1, 1)

    def at_month_end(self, offset: int) -> Clock:
        """Return a copy set to the month end ``offset`` months away, at the same time of day."""
        last_day = self.first_of_month(offset + 1) - timedelta(days=1)
        return replace(self, as_of=datetime.combine(last_day, self.as_of.time()))


class LiveClock(Clock):
    """A clock for views, whose timestamp Spark evaluates once per query."""

    @property
    def now_sql(self) -> str:
        """The SQL expression for the local timestamp at query start."""
        return "localtimestamp()"


# Default reporting period for jobs called without a clock: the time the warehouse
# snapshot was extracted, and the end time of its change feeds.
SNAPSHOT = Clock(datetime(2024, 2, 29, 12))
FEED_END = SNAPSHOT.at_month_end(1)

"""Date range utilities for table date bounds, holdout periods and filling missing days."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.runtime import materialize


@dataclass(frozen=True)
class Span:
    """An inclusive date range from ``first`` to ``last``. Literal bounds allow Parquet predicate pushdown."""

    first: date
    last: date

    @property
    def days(self) -> int:
        """Number of days in the span, or 0 if ``last`` is before ``first``."""
        return max((self.last - self.first).days + 1, 0)

    @property
    def weeks(self) -> int:
        """Number of Monday-to-Sunday weeks that overlap the span."""
        return (
            (self.first.weekday() + self.days - 1) // DAYS_PER_WEEK + 1
            if self.days
            else 0
        )

    def tail(self, days: int) -> "Span":
        """Return a span of length ``days`` ending on ``last``. It may start before this span."""
        return Span(self.last - timedelta(days - 1), self.last)

    def preceding(self, days: int) -> "Span":
        """Return a span of length ``days`` ending the day before this span starts."""
        return Span(self.first - timedelta(days), self.first - timedelta(1))

    def moved_back(self, days: int) -> "Span":
        """Return this span shifted back by ``days``."""
        return Span(self.first - timedelta(days), self.last - timedelta(days))

    def with_lookback(self, days: int) -> "Span":
        """Return this span with its start extended back by ``days``."""
        return Span(self.first - timedelta(days), self.last)

    def overlap(self, other: "Span") -> "Span":
        """Return the intersection of the two spans."""
        return Span(max(self.first, other.first), min(self.last, other.last))

    def dates(self) -> list[date]:
        """Return all dates in the span in ascending order."""
        return [self.first + timedelta(offset) for offset in range(self.days)]

    def months(self) -> list["Span"]:
        """Split the span at calendar month boundaries."""
        by_month = (
            list(days) for _, days in groupby(self.dates(), key=lambda day: day.month)
        )
        return [Span(days[0], days[-1]) for days in by_month]

    def covers(self, column: str = "sale_date") -> Column:
        """Return a predicate matching rows dated within the span."""
        return F.col(column).between(self.first, self.last)

    def follows(self, column: str = "sale_date") -> Column:
        """Return a predicate matching rows dated before the span."""
        return F.col(column) < F.lit(self.first)


EMPTY_SPAN = Span(date(1970, 1, 2), date(1970, 1, 1))


def get_date_span(
    df: DataFrame, start_col: str = "sale_date", end_col: str = "sale_date"
) -> Span:
    """Return the span from ``min(start_col)`` to ``max(end_col)``, or ``EMPTY_SPAN`` if there are no dates."""
    bounds = df.agg(F.min(start_col), F.max(end_col)).first()
    return EMPTY_SPAN if bounds[0] is None else Span(*bounds)


def get_span_and_row_count(panel: DataFrame) -> tuple[Span, int]:
    """Compute a panel's date span and row count in a single pass."""
    min_date, max_date, row_count = panel.agg(
        F.min("sale_date"), F.max("sale_date"), F.count("*")
    ).first()
    return EMPTY_SPAN if min_date is None else Span(min_date, max_date), row_count


def fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing date in the input's span. Expects one row per ``sale_date``."""
    daily_df = materialize(daily_df)
    date_sequence = daily_df.agg(
        F.sequence(F.min("sale_date"), F.max("sale_date")).alias("days")
    )
    calendar = date_sequence.select(F.explode("days").alias("sale_date"))
    return calendar.join(daily_df, "sale_date", "left").fillna(0)


def flag_closures(df: DataFrame, closures: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag for announced closure dates, ignoring duplicate announcements."""
    # Deduplicating by date limits the broadcast to one row per calendar day.
    closure_dates = closures.select(
        F.col("closed_date").alias("sale_date"), F.lit(True).alias("is_listed")
    )
    return df.join(F.broadcast(closure_dates.distinct()), "sale_date", "left").fillna(
        {"is_listed": False}
    )

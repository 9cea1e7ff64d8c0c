"""Calendar expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays are numbered from Monday = 0, matching Spark's ``weekday``.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = WEEKDAY_NAMES.index("Saturday")
DAYS_PER_WEEK = len(WEEKDAY_NAMES)
DECEMBER = 12

CALENDAR_FEATURES = ("dayofweek", "is_saturday", "weekofyear", "month", "is_december")


def sale_date_column() -> Column:
    """Return the calendar date of an invoice line."""
    return F.col("invoice_ts").cast("date")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def is_saturday(date_col: Column | str = "sale_date") -> Column:
    """Check whether the date is a Saturday, when the shop is normally closed."""
    return F.weekday(date_col) == SATURDAY


def weekday_name(dayofweek: Column) -> Column:
    """Return the English name for a weekday number, regardless of locale."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), dayofweek)


def calendar_features(date_col: Column | str = "sale_date") -> dict[str, Column]:
    """Return the date features known in advance, keyed by the names in ``CALENDAR_FEATURES``."""
    return {
        "dayofweek": F.weekday(date_col),
        "is_saturday": is_saturday(date_col).cast("int"),
        "weekofyear": F.weekofyear(date_col),
        "month": F.month(date_col),
        "is_december": (F.month(date_col) == DECEMBER).cast("int"),
    }

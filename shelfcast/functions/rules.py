"""Business rules that determine which invoice lines count as demand.

A line counts as demand when it is a paid sale of a product. Cancellations, returns, fees and free lines are
excluded. Lines are not dropped for a missing customer, a missing timestamp or a very large quantity.
Strings are never trimmed or case-normalized.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column

# The two fiscal years in the source data, and the start date of the second.
SOURCE_PERIODS = ("Year 2009-2010", "Year 2010-2011")
SOURCE_PERIOD_BOUNDARY = date(2010, 12, 1)


@dataclass(frozen=True)
class CleaningRules:
    """Retailer-specific rules for identifying cancellations and product codes. Predicates never return null."""

    cancellation_prefix: str = "C"
    # Five ASCII digits and optional letters. Unlike "$", "\z" does not accept a trailing newline.
    product_pattern: str = r"\A[0-9]{5}[A-Za-z]*\z"

    def is_cancellation(self) -> Column:
        """Check whether the invoice number starts with the cancellation prefix."""
        return F.col("invoice").isNotNull() & F.col("invoice").startswith(
            self.cancellation_prefix
        )

    def is_product(self) -> Column:
        """Check whether the stock code identifies a product rather than a fee, a service or a typo."""
        return F.col("stock_code").isNotNull() & F.col("stock_code").rlike(
            self.product_pattern
        )

    def is_demand(self) -> Column:
        """Check whether the line passes all four rules. The comparisons come first and are pushed down to Parquet."""
        return (
            has_positive_quantity()
            & has_positive_price()
            & ~self.is_cancellation()
            & self.is_product()
        )

    def violations(self) -> dict[str, Column]:
        """Return one flag per rule, true where the line violates that rule."""
        return {
            "is_cancellation": self.is_cancellation(),
            "bad_quantity": ~has_positive_quantity(),
            "non_product": ~self.is_product(),
            "bad_price": ~has_positive_price(),
        }


STANDARD_RULES = CleaningRules()


def has_positive_quantity() -> Column:
    """Check whether the quantity is non-null and positive."""
    quantity = F.col("quantity")
    return quantity.isNotNull() & (quantity > 0)


def has_positive_price() -> Column:
    """Check whether the price is positive. Spark orders NaN above every number, so it is excluded explicitly."""
    price = F.col("price")
    return price.isNotNull() & (price > 0) & ~F.isnan(price)


def price_or_null() -> Column:
    """Return the unit price, replacing NaN with null."""
    return F.nanvl("price", F.lit(None))


def line_revenue() -> Column:
    """Return signed quantity times price, or null if either is missing."""
    return F.col("quantity") * price_or_null()


def in_first_period(boundary: date = SOURCE_PERIOD_BOUNDARY) -> Column:
    """Check whether the line is dated before the boundary. Lines with a null date belong to the second period."""
    return F.coalesce(sale_date_column() < F.lit(boundary), F.lit(False))

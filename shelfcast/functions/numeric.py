"""Numeric expressions that return null for undefined results and do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extra decimal places kept beyond the requested precision. Any further digits are treated as floating-point error.
GUARD_DIGITS = 6


def round_half_up(value: Column | str, digits: int = 0) -> Column:
    """Round half up, even when floating-point error leaves a sum slightly below the midpoint."""
    return F.round(F.round(value, digits + GUARD_DIGITS), digits)


def round_to_cents(amount: Column | str) -> Column:
    """Round a monetary amount to two decimal places."""
    return round_half_up(amount, 2)


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error so that ties and threshold comparisons are stable."""
    return F.round(value, 10)


def percent(part: Column, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def sum_where(condition: Column, value: Column) -> Column:
    """Aggregate: sum over the rows matching the condition, or 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def mean_where(condition: Column, value: Column) -> Column:
    """Aggregate: mean over the rows matching the condition, or null if none match."""
    return F.avg(F.when(condition, value))


def share_where(condition: Column) -> Column:
    """Aggregate: fraction of all rows that match the condition."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs. Null instead of an error if either column is constant."""
    both_not_null = x.isNotNull() & y.isNotNull()

    def has_variance(column: Column) -> Column:
        return F.min(F.when(both_not_null, column)) < F.max(
            F.when(both_not_null, column)
        )

    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(
        has_variance(x) & has_variance(y), F.try_divide(F.regr_sxy(y, x), denominator)
    )

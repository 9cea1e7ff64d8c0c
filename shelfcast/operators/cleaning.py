"""Filter raw invoice lines into demand lines (duplicates retained) and clean lines (deduplicated)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start, sale_date_column
from shelfcast.functions.rules import (
    SOURCE_PERIOD_BOUNDARY,
    SOURCE_PERIODS,
    STANDARD_RULES,
    CleaningRules,
    in_first_period,
    price_or_null,
)
from shelfcast.operators.grouping import aggregate_in_parts
from shelfcast.schemas import LINE_COLUMNS

# The lines of an order share half their values, so they compress well when kept in the same partition.
ORDER_KEY = ("invoice", "invoice_ts")
PRODUCT_MONTH_KEY = ("stock_code", "sale_month")


def nullify_nan_prices(lines: DataFrame) -> DataFrame:
    """Replace NaN prices with null so that missing prices have a single representation."""
    return lines.withColumn("price", price_or_null())


def tag_source_period(
    lines: DataFrame,
    boundary: date = SOURCE_PERIOD_BOUNDARY,
    labels: tuple[str, str] = SOURCE_PERIODS,
) -> DataFrame:
    """Add ``source_period``, the fiscal year of the line."""
    return lines.withColumn(
        "source_period",
        F.when(in_first_period(boundary), labels[0]).otherwise(labels[1]),
    )


def demand_lines(lines: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return paid product sales, including duplicates."""
    return lines.filter(rules.is_demand())


def drop_undated_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``invoice_ts``."""
    return lines.filter(F.col("invoice_ts").isNotNull())


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on all eight line columns. Heavily duplicated lines are pre-aggregated before the shuffle."""
    lines = lines.select(*LINE_COLUMNS)
    if lines.isStreaming:
        return lines.distinct()
    return aggregate_in_parts(lines, ORDER_KEY, lambda df: df.distinct())


def clean_lines(lines: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return paid product sales with exact duplicates removed. Values are not modified."""
    return deduplicate_lines(demand_lines(lines, rules))


def count_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its occurrence count in ``copies``. NaN prices are treated as null."""
    return _count_occurrences(lines.select(*LINE_COLUMNS), ORDER_KEY)


def count_occurrences_by_product(lines: DataFrame) -> DataFrame:
    """Like ``count_occurrences``, but add ``sale_month``. Sums by ``PRODUCT_MONTH_KEY`` need no further shuffle."""
    return _count_occurrences(
        lines.select(
            *LINE_COLUMNS, month_start(sale_date_column()).alias("sale_month")
        ),
        PRODUCT_MONTH_KEY,
    )


def rejected_lines(
    lines: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the lines that fail the demand rules, with a violation flag for each rule."""
    return nullify_nan_prices(
        lines.filter(~rules.is_demand()).withColumns(rules.violations())
    )


def _count_occurrences(lines: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    row_count = F.count("*").alias("copies")
    return aggregate_in_parts(
        nullify_nan_prices(lines),
        partition_cols,
        lambda df: df.groupBy(df.columns).agg(row_count),
    )

"""Data quality metrics. Functions take raw invoice lines, including duplicates, or ``quality_tally`` output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start, sale_date_column
from shelfcast.functions.numeric import share_where, sum_where, round_to_cents
from shelfcast.functions.rules import STANDARD_RULES, CleaningRules, line_revenue
from shelfcast.operators.cleaning import (
    PRODUCT_MONTH_KEY,
    count_occurrences,
    count_occurrences_by_product,
)

ALL_PERIODS = "all"
UNDATED_PERIOD = "undated"


def summarize_raw_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and the earliest and latest invoice timestamps."""
    return lines.agg(
        F.count("*").alias("raw_rows"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def defect_rates(lines: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return the share of lines with each common defect."""
    return lines.agg(
        *(
            share_where(condition).alias(f"{name}_share")
            for name, condition in _defect_conditions(rules).items()
        )
    )


def cancellation_overlap(
    lines: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count all cancellations and those with a negative quantity, to check whether one rule implies the other."""
    return lines.filter(rules.is_cancellation()).agg(
        F.count_if(F.col("quantity") < 0).alias("cancelled_negative"),
        F.count("*").alias("cancelled"),
    )


def non_product_summary(
    lines: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Summarize non-product entries such as fees: share of lines, distinct code count and share of gross revenue."""
    code_totals = lines.groupBy("stock_code").agg(
        F.count("*").alias("lines"),
        sum_where(line_revenue() > 0, line_revenue()).alias("takings"),
    )
    is_non_product = ~rules.is_product()
    return code_totals.agg(
        F.try_divide(sum_where(is_non_product, F.col("lines")), F.sum("lines")).alias(
            "non_product_share"
        ),
        F.count_if(is_non_product).alias("non_product_codes"),
        F.try_divide(
            sum_where(is_non_product, F.col("takings")), F.sum("takings")
        ).alias("non_product_revenue_share"),
    )


def top_non_product_codes(
    lines: DataFrame, top_n: int = 15, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the most frequent non-product codes with their net revenue."""
    line_metrics = lines.select(
        "stock_code", F.lit(1).alias("raw_rows"), line_revenue().alias("revenue")
    )
    return top_non_product_codes_from_tally(line_metrics, top_n, rules)


def top_non_product_codes_from_tally(
    quality_stats: DataFrame, top_n: int = 15, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Compute ``top_non_product_codes`` from ``quality_tally`` output."""
    revenue = round_to_cents(F.coalesce(F.sum("revenue"), F.lit(0.0)))
    return (
        quality_stats.filter(~rules.is_product())
        .groupBy("stock_code")
        .agg(F.sum("raw_rows").alias("line_count"), revenue.alias("revenue"))
        .orderBy(F.desc("line_count"), "stock_code")
        .limit(top_n)
    )


def count_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Count exact duplicates, excluding first occurrences, before any cleaning rule is applied."""
    duplicate_count = F.coalesce(F.sum("copies") - F.count("*"), F.lit(0))
    return count_occurrences(lines).agg(
        duplicate_count.alias("duplicate_rows"),
        F.try_divide(duplicate_count, F.sum("copies")).alias("duplicate_share"),
    )


def demand_retention(
    lines: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count the lines and distinct products that pass the demand filter."""
    is_demand = F.col("kept")
    return lines.withColumn("kept", rules.is_demand()).agg(
        F.count_if(is_demand).alias("demand_rows"),
        share_where(is_demand).alias("demand_share"),
        F.count_distinct(F.when(is_demand, F.col("stock_code"))).alias(
            "demand_products"
        ),
    )


def quality_profile(
    lines: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Compute all quality metrics per month, for undated lines and overall, shuffling the lines only once."""
    return quality_profile_from_tally(quality_tally(lines, rules), rules)


def quality_tally(lines: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Aggregate defect counts, gross revenue (``takings``), net ``revenue`` and demand ``quantity`` by code and day."""
    occurrences = F.col("copies")
    return (
        count_occurrences_by_product(lines)
        .groupBy(*PRODUCT_MONTH_KEY, sale_date_column().alias("sale_date"))
        .agg(
            F.sum(occurrences).alias("raw_rows"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            *(
                count_expr.alias(name)
                for name, count_expr in _line_count_aggs(rules).items()
            ),
            sum_where(line_revenue() > 0, line_revenue() * occurrences).alias(
                "takings"
            ),
            F.sum(line_revenue() * occurrences).alias("revenue"),
            sum_where(rules.is_demand(), F.col("quantity") * occurrences).alias(
                "quantity"
            ),
        )
        .drop("sale_month")
    )


def quality_profile_from_tally(
    quality_stats: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Compute ``quality_profile`` from ``quality_tally`` output.

    Grouping by period and stock code first lets a plain row count give the number of distinct codes.
    """
    is_product = F.col("is_product")
    rollup_aggs = [
        F.sum("raw_rows").alias("raw_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in _line_count_aggs(rules)),
    ]
    month_label = F.coalesce(
        F.date_format(month_start("sale_date"), "yyyy-MM"), F.lit(UNDATED_PERIOD)
    )
    return (
        quality_stats.withColumn(
            "period", F.explode(F.array(month_label, F.lit(ALL_PERIODS)))
        )
        .groupBy("period", "stock_code")
        .agg(*rollup_aggs, F.sum("takings").alias("takings"))
        .withColumn("is_product", rules.is_product())
        .groupBy("period")
        .agg(
            *rollup_aggs,
            F.count_if(~is_product).alias("non_product_codes"),
            F.count_if(F.col("demand_rows") > 0).alias("demand_products"),
            (F.sum("demand_rows") / F.sum("raw_rows")).alias("demand_share"),
            F.try_divide(
                sum_where(~is_product, F.col("takings")), F.sum("takings")
            ).alias("non_product_revenue_share"),
        )
    )


def _line_count_aggs(rules: CleaningRules) -> dict[str, Column]:
    """Build the aggregate expressions that count lines by category over ``count_occurrences`` output."""
    occurrences = F.col("copies")
    defects = _defect_conditions(rules)
    return {
        "missing_customer": sum_where(defects["missing_customer"], occurrences),
        "cancelled": sum_where(defects["cancellation"], occurrences),
        "negative_qty": sum_where(defects["negative_qty"], occurrences),
        "cancelled_negative": sum_where(
            defects["cancellation"] & defects["negative_qty"], occurrences
        ),
        "zero_price": sum_where(defects["zero_price"], occurrences),
        "negative_price": sum_where(defects["negative_price"], occurrences),
        "non_product": sum_where(~rules.is_product(), occurrences),
        "duplicate_rows": F.sum(occurrences - 1),
        "demand_rows": sum_where(rules.is_demand(), occurrences),
    }


def _defect_conditions(rules: CleaningRules) -> dict[str, Column]:
    return {
        "missing_customer": F.col("customer_id").isNull(),
        "cancellation": rules.is_cancellation(),
        "negative_qty": F.col("quantity") < 0,
        "zero_price": F.col("price") == 0,
        "negative_price": F.col("price") < 0,
    }

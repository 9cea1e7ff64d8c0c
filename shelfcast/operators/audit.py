"""Data quality audits of the rows that cleaning removes and the anomalies it deliberately retains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import sale_date_column
from shelfcast.functions.numeric import sum_where
from shelfcast.functions.rules import (
    STANDARD_RULES,
    CleaningRules,
    has_positive_price,
    has_positive_quantity,
)
from shelfcast.operators.cleaning import (
    ORDER_KEY,
    nullify_nan_prices,
    count_occurrences,
    deduplicate_lines,
)
from shelfcast.operators.grouping import aggregate_in_parts
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import grouped_quantile
from shelfcast.operators.sieves import sieve
from shelfcast.runtime import materialize, materialize_compressed
from shelfcast.schemas import LINE_COLUMNS

REPORT_COUNTS = (
    "raw_rows",
    "cancellations",
    "negative_qty",
    "non_product_codes",
    "nonpositive_price",
    "duplicates",
    "missing_customer_kept",
    "clean_rows",
)
# Lines that match on these columns are probably duplicate entries, even if other columns differ.
ENTRY_COLUMNS = ("invoice", "stock_code", "quantity", "price", "invoice_ts")
BULK_FACTOR = 10.0


def funnel_counts(rules: CleaningRules = STANDARD_RULES) -> list[Column]:
    """Return aggregate expressions that count the lines matching each rule. A line may match several rules."""
    return [
        F.count_if(rules.is_cancellation()).alias("cancellations"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_qty"),
        F.count_if(~rules.is_product()).alias("non_product_codes"),
        F.count_if(F.col("price") <= 0).alias("nonpositive_price"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
    ]


def cleaning_funnel(
    lines: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return one row with the raw line count and the ``funnel_counts``."""
    return lines.agg(F.count("*").alias("raw_rows"), *funnel_counts(rules))


def aggregate_cleaning_counts(
    lines: DataFrame,
    group_by: Sequence[Column | str] = (),
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Compute the ``REPORT_COUNTS`` and the clean ``quantity`` for each group of raw lines.

    When grouped by product and day, one pass over the lines yields both the cleaning report and daily demand.
    """
    copies, is_valid = F.col("copies"), F.col("kept")
    # Rejected lines are only counted, so null out their long text columns to reduce shuffle size.
    pruned = lines.withColumns(
        {
            name: F.when(rules.is_demand(), F.col(name))
            for name in ("description", "country")
        }
    )
    return (
        count_occurrences(pruned)
        .withColumn("kept", rules.is_demand())
        .groupBy(*group_by)
        .agg(
            F.sum(copies).alias("raw_rows"),
            sum_where(rules.is_cancellation(), copies).alias("cancellations"),
            sum_where(F.col("quantity") < 0, copies).alias("negative_qty"),
            sum_where(~rules.is_product(), copies).alias("non_product_codes"),
            sum_where(F.col("price") <= 0, copies).alias("nonpositive_price"),
            sum_where(is_valid, copies - 1).alias("duplicates"),
            F.count_if(is_valid & F.col("customer_id").isNull()).alias(
                "missing_customer_kept"
            ),
            F.count_if(is_valid).alias("clean_rows"),
            sum_where(is_valid, F.col("quantity")).alias("quantity"),
        )
    )


def cleaning_report(cleaning_counts: DataFrame) -> DataFrame:
    """Sum ``aggregate_cleaning_counts`` output to one row. Rule counts overlap, so may not total the rows dropped."""
    totals = cleaning_counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in REPORT_COUNTS)
    )
    return totals.withColumn(
        "missing_customer_share", F.try_divide("missing_customer_kept", "clean_rows")
    )


def rule_impact(lines: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Break down each product's raw net quantity into the amount each rule removes, in order, and the remainder."""
    outcome = (
        F.when(rules.is_cancellation(), "cancelled")
        .when(~has_positive_quantity(), "nonpositive")
        .when(~has_positive_price(), "unpriced")
        .otherwise("kept")
    )
    quantity = F.col("quantity")
    copies = F.col("copies")
    is_valid = F.col("outcome") == "kept"
    return (
        count_occurrences(lines.filter(rules.is_product()))
        .withColumn("outcome", outcome)
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(quantity * copies), F.lit(0)).alias("raw_qty"),
            *(
                sum_where(F.col("outcome") == reason, quantity * copies).alias(
                    f"{reason}_qty"
                )
                for reason in ("cancelled", "nonpositive", "unpriced")
            ),
            sum_where(is_valid, quantity * (copies - 1)).alias("duplicate_qty"),
            sum_where(is_valid, quantity).alias("clean_qty"),
            sum_where(is_valid & F.col("customer_id").isNull(), quantity).alias(
                "guest_qty"
            ),
        )
    )


def find_duplicate_groups(demand: DataFrame) -> DataFrame:
    """Find demand lines entered more than once, with the quantities that deduplication removes and misses."""
    quantity = F.col("quantity")
    copies = F.col("copies")
    variants = F.col("variants")
    return (
        count_occurrences(demand)
        .groupBy(*ENTRY_COLUMNS)
        .agg(F.sum(copies).alias("copies"), F.count("*").alias("variants"))
        .filter(copies > 1)
        .withColumns(
            {
                "removed_qty": quantity * (copies - variants),
                "suspect_qty": quantity * (variants - 1),
            }
        )
    )


def find_bulk_orders(demand: DataFrame, factor: float = BULK_FACTOR) -> DataFrame:
    """Return clean lines with more than ``factor`` times their product's median quantity, for review.

    The demand lines are scanned a second time for the comparison, so only the few outliers are shuffled again.
    """
    medians = grouped_quantile(
        deduplicate_lines(demand), ["stock_code"], "quantity", 0.5
    )
    medians = materialize(medians.withColumnRenamed("quantile", "median_qty"))
    return (
        lookup_join(demand, medians, ["stock_code"])
        .filter(F.col("quantity") > factor * F.col("median_qty"))
        .select(*demand.columns, "median_qty")
        .distinct()
    )


def suspect_lines(source: DataFrame, mirror: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to candidate mismatched lines, including all their duplicates. Only hashes are shuffled.

    Hashes with equal counts in both tables are dropped, and the rest select their lines through bounded-size
    approximate membership filters. These allow false positives, so confirm with ``find_line_count_mismatches``. A
    mismatch is missed only if a missing and an extra line collide on both the 32-bit order and 64-bit line hashes.
    """
    # Spark's hash functions skip nulls, so include a bitmask of the null columns in the line hash.
    null_mask = sum(
        F.when(F.isnull(name), 2**bit).otherwise(0)
        for bit, name in enumerate(LINE_COLUMNS)
    )
    hashes = {
        "order_hash": F.hash(*ORDER_KEY),
        "line_hash": F.xxhash64(*LINE_COLUMNS, null_mask),
    }
    combined = source.withColumn("side", F.lit(1)).unionByName(
        mirror.withColumn("side", F.lit(-1))
    )
    lines = nullify_nan_prices(combined).withColumns(hashes)

    def find_mismatches(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*hashes)
            .agg(F.sum("side").alias("surplus"))
            .filter("surplus != 0")
            .select(*hashes)
        )

    mismatched_hashes = materialize(
        aggregate_in_parts(
            lines.select(*hashes, "side"), ["order_hash"], find_mismatches
        )
    )
    # Filter on the order hash first because it is cheaper to compute.
    is_candidate = sieve(mismatched_hashes, ["order_hash"]) & sieve(
        mismatched_hashes, ["line_hash"]
    )
    candidates = materialize_compressed(
        lines.filter(is_candidate).drop(*hashes), "suspect_lines"
    )
    return candidates.filter("side = 1").drop("side"), candidates.filter(
        "side = -1"
    ).drop("side")


def find_line_count_mismatches(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the distinct lines whose counts differ between the two tables. NaN prices are treated as null."""
    in_source = F.col("in_source")
    combined = source.withColumn("in_source", F.lit(True)).unionByName(
        mirror.withColumn("in_source", F.lit(False))
    )
    counts = F.count_if(in_source).alias("source_copies"), F.count_if(~in_source).alias(
        "mirror_copies"
    )

    def find_mismatches(lines: DataFrame) -> DataFrame:
        return (
            lines.groupBy(*LINE_COLUMNS)
            .agg(*counts)
            .filter("source_copies != mirror_copies")
        )

    return aggregate_in_parts(nullify_nan_prices(combined), ORDER_KEY, find_mismatches)


def control_totals(lines: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute daily control totals for both tables, which the sender can reproduce to verify a transfer."""
    common_aggs = (
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(F.col("quantity").cast("double")), F.lit(0.0)).alias(
            "net_qty"
        ),
        F.count_distinct("stock_code").alias("codes"),
    )
    line_totals = lines.groupBy(
        F.lit("invoice_lines").alias("table_name"),
        sale_date_column().alias("sale_date"),
    ).agg(
        *common_aggs,
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    panel_totals = panel.groupBy(
        F.lit("demand_panel").alias("table_name"), "sale_date"
    ).agg(*common_aggs)
    return line_totals.unionByName(panel_totals, allowMissingColumns=True)

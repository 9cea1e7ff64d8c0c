"""Individual and combined cleaning rules, and audits of their impact."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import rules
from shelfcast.operators import audit, cleaning, policies, returns
from shelfcast.queries.inputs import clean_lines, demand_lines, load_raw_lines
from shelfcast.runtime import new_work_dir
from shelfcast.sources.sinks import write_table


def flag_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw lines that belong to a cancellation invoice."""
    return _load_typed_lines(spark, data_dir).withColumn(
        "is_cancellation", rules.STANDARD_RULES.is_cancellation()
    )


def flag_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw lines whose stock code is a product code."""
    return _load_typed_lines(spark, data_dir).withColumn(
        "is_product", rules.STANDARD_RULES.is_product()
    )


def positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive quantity."""
    return _load_typed_lines(spark, data_dir).filter(rules.has_positive_quantity())


def positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive price."""
    return load_raw_lines(spark, data_dir).filter(rules.has_positive_price())


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each raw line's signed revenue."""
    return _load_typed_lines(spark, data_dir).withColumn(
        "revenue", rules.line_revenue()
    )


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw lines without applying any cleaning rules."""
    return cleaning.deduplicate_lines(_load_typed_lines(spark, data_dir))


def demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid product sales, including duplicates."""
    return demand_lines(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid product sales with exact duplicates removed."""
    return clean_lines(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that fail the cleaning rules, with all their rejection reasons."""
    return write_table(
        cleaning.rejected_lines(load_raw_lines(spark, data_dir)),
        new_work_dir(spark, "rejected_lines"),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines affected by each rule."""
    return audit.cleaning_funnel(load_raw_lines(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of violations per rule, duplicates removed and lines retained."""
    return audit.cleaning_report(
        audit.aggregate_cleaning_counts(load_raw_lines(spark, data_dir))
    )


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's raw net quantity with its clean demand, rule by rule."""
    return audit.rule_impact(load_raw_lines(spark, data_dir))


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate lines, including near-duplicates that exact deduplication misses."""
    return audit.find_duplicate_groups(demand_lines(spark, data_dir))


def flag_bulk_orders(
    spark: SparkSession, data_dir: str, factor: float = audit.BULK_FACTOR
) -> DataFrame:
    """Find bulk orders among the clean lines, using ``factor`` times the product's median quantity as the threshold."""
    return audit.find_bulk_orders(demand_lines(spark, data_dir), factor)


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of the product."""
    return returns.match_cancellations(load_raw_lines(spark, data_dir))


def _load_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nullify_nan_prices(load_raw_lines(spark, data_dir))


def compare_cleaning_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the panel and score the baseline with each cleaning decision reversed in turn."""
    return policies.compare_policies(load_raw_lines(spark, data_dir))

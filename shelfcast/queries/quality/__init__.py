"""Data quality profiling of the raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import quality
from shelfcast.plans import reports
from shelfcast.queries.inputs import resolve_expected_rows, load_raw_lines
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw line count and the earliest and latest timestamps."""
    return quality.summarize_raw_lines(load_raw_lines(spark, data_dir))


def quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of raw lines with each common data quality issue."""
    return quality.defect_rates(load_raw_lines(spark, data_dir))


def cancel_negative_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cancellations that also have a negative quantity."""
    return quality.cancellation_overlap(load_raw_lines(spark, data_dir))


def non_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fee, service and mistyped codes by line count and revenue."""
    return quality.non_product_summary(load_raw_lines(spark, data_dir))


def top_non_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 most frequent non-product codes with their signed revenue."""
    return quality.top_non_product_codes(load_raw_lines(spark, data_dir))


def raw_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw lines, excluding the first occurrence of each."""
    return quality.count_duplicate_lines(load_raw_lines(spark, data_dir))


def demand_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and products retained by the demand filters."""
    return quality.demand_retention(load_raw_lines(spark, data_dir))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all data quality metrics overall and per month to detect drift."""
    return quality.quality_profile(load_raw_lines(spark, data_dir))


def profile_transactions(
    spark: SparkSession, data_dir: str, expected_rows: int | None = None
) -> DataFrame:
    """Write the exploratory reports on quality, intermittency and seasonality, and return their summary metrics."""
    source = table_path(data_dir, "invoice_lines")
    target = new_work_dir(spark, "profile")
    row_count = resolve_expected_rows(spark, data_dir, expected_rows)
    return reports.profile_lines(spark, source, target, expected_rows=row_count)

"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.operators.holdout import holdout_span
from shelfcast.operators.spans import Span
from shelfcast.sources.readers import read_table


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def resolve_expected_rows(
    spark: SparkSession, data_dir: str, expected_rows: int | None
) -> int:
    """Return ``expected_rows``, defaulting to the raw table's row count because a data directory has no manifest."""
    return (
        load_raw_lines(spark, data_dir).count()
        if expected_rows is None
        else expected_rows
    )


def demand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid product sales, including duplicates."""
    return cleaning.demand_lines(load_raw_lines(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid product sales with exact duplicates removed."""
    return cleaning.clean_lines(load_raw_lines(spark, data_dir))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored daily panel."""
    return read_table(spark, data_dir, "demand_panel")


def load_panel_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Span]:
    """Return the stored daily panel and its holdout span (the last 56 days)."""
    panel = load_panel(spark, data_dir)
    return panel, holdout_span(panel)

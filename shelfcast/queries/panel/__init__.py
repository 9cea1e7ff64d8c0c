"""Queries that build the zero-filled daily panel from clean invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import panel
from shelfcast.plans import dataset
from shelfcast.queries.inputs import clean_lines, resolve_expected_rows
from shelfcast.runtime import new_work_dir
from shelfcast.schemas import PANEL_KEY
from shelfcast.sources.readers import read_panel, table_path
from shelfcast.sources.sinks import write_table


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 products by total quantity after cleaning."""
    return panel.get_top_products(clean_lines(spark, data_dir))


def top_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clean lines to the top 50 products."""
    return panel.filter_top_products(clean_lines(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity of clean lines per product and sale date."""
    return panel.daily_demand(clean_lines(spark, data_dir)).dropna(subset="sale_date")


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled daily panel for the top 50 products without writing it."""
    return panel.daily_panel(clean_lines(spark, data_dir))


def product_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected (product, date) keys of the panel for the top 50 products."""
    return daily_panel(spark, data_dir).select(*PANEL_KEY)


def build_daily_panel(
    spark: SparkSession, data_dir: str, expected_rows: int | None = None
) -> DataFrame:
    """Validate and clean the raw lines, then write the cleaning report and the panel for the top 50 products."""
    source = table_path(data_dir, "invoice_lines")
    target = new_work_dir(spark, "panel")
    row_count = resolve_expected_rows(spark, data_dir, expected_rows)
    return dataset.build_panel(spark, source, target, expected_rows=row_count)


def backfill_catalogue_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the panel for the full catalogue by month."""
    source = table_path(data_dir, "invoice_lines")
    target = new_work_dir(spark, "catalogue_panel")
    return dataset.backfill_panel(spark, source, target)


def scan_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored panel's columns as string, date and double, failing if any is missing."""
    return read_panel(spark, table_path(data_dir, "demand_panel"))


def write_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed Parquet copy of the panel and read it back."""
    return write_table(scan_panel(spark, data_dir), new_work_dir(spark, "panel"))

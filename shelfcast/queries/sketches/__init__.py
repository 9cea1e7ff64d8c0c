"""Sketch-based approximate aggregations for very large catalogues and customer bases."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import sketches
from shelfcast.plans import reports
from shelfcast.queries.inputs import demand_lines
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per product from stored monthly sketches."""
    return reports.estimate_reach(
        spark, table_path(data_dir, "invoice_lines"), new_work_dir(spark, "reach")
    )


def approx_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer and product counts over a trailing 28-day window for each day."""
    return sketches.estimate_rolling_activity(demand_lines(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order quantity quantiles per product."""
    return sketches.estimate_quantity_quantiles(demand_lines(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.5% of total demand."""
    return sketches.find_heavy_hitters(demand_lines(spark, data_dir))

"""Demand and revenue over time, by product and by country."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import sale_date_column
from shelfcast.operators import demand, sales
from shelfcast.operators.panel import daily_demand
from shelfcast.queries.inputs import clean_lines, demand_lines
from shelfcast.sources.readers import read_table


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum demand and count days with sales per product and week."""
    return demand.weekly_demand(demand_lines(spark, data_dir))


def daily_total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of total demand across all products."""
    return demand.daily_totals(
        demand_lines(spark, data_dir).withColumn("sale_date", sale_date_column())
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-of-week seasonality of total demand and its strength."""
    return demand.weekday_profile(daily_total_demand(spark, data_dir))


def weekday_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variation across weekday means as a single metric."""
    return demand.weekday_strength(weekday_profile(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days included in each weekday mean."""
    return weekday_profile(spark, data_dir).select(
        "dayofweek", "day_count", "total_days"
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of total daily demand at lags 1 and 7."""
    return demand.total_autocorrelation(daily_total_demand(spark, data_dir))


def intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily and weekly zero-demand rates for the top 50 products."""
    return demand.intermittency(daily_demand(demand_lines(spark, data_dir)))


def trading_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish closures from missing data by checking each day against the trading calendar."""
    return demand.trading_day_audit(
        demand_lines(spark, data_dir), read_table(spark, data_dir, "shop_closures")
    )


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 15 countries by product revenue, with their order counts."""
    return sales.country_revenue(demand_lines(spark, data_dir))


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly quantity, revenue and orders by country and product, with subtotals."""
    return sales.monthly_rollup(demand_lines(spark, data_dir))


def source_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's clean demand and rank between the two fiscal years."""
    return sales.compare_periods(clean_lines(spark, data_dir))

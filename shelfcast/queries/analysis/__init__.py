"""Reports on the stored daily panel."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import panel_analysis as analysis
from shelfcast.operators import series
from shelfcast.plans import reports, sql_script
from shelfcast.queries.inputs import load_panel_and_holdout, load_panel
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check panel completeness, which lag features depend on."""
    return analysis.panel_shape(load_panel(spark, data_dir))


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise demand by day of week to identify weekdays with no demand."""
    return analysis.weekday_demand(
        analysis.compute_daily_stats(load_panel(spark, data_dir))
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by month."""
    return analysis.monthly_trend(
        analysis.compute_daily_stats(load_panel(spark, data_dir))
    )


def zero_day_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rate of zero-demand days across products."""
    return analysis.zero_day_rates(_load_product_stats(spark, data_dir))


def demand_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by demand with their daily means."""
    return analysis.demand_leaders(_load_product_stats(spark, data_dir))


def pareto_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten products' share of total demand."""
    return analysis.pareto_concentration(_load_product_stats(spark, data_dir))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by cumulative share of demand."""
    return analysis.abc_classes(_load_product_stats(spark, data_dir))


def demand_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten products with the highest coefficient of variation."""
    return analysis.demand_volatility(_load_product_stats(spark, data_dir))


def leader_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product's daily demand series."""
    return analysis.get_top_product_series(
        load_panel(spark, data_dir), _load_product_stats(spark, data_dir)
    )


def leader_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product's first 30 days with a seven-day rolling mean."""
    return analysis.preview_top_product_series(leader_series(spark, data_dir))


def rolling_mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seven-day rolling mean per product and flag the top product."""
    return analysis.rolling_mean_demand(load_panel(spark, data_dir))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy."""
    return series.classify_demand_patterns(load_panel(spark, data_dir))


def product_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's demand autocorrelation at the lags used by the model."""
    return series.product_autocorrelation(load_panel(spark, data_dir))


def holdout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's holdout drift relative to the training period and the previous year."""
    return series.holdout_drift(*load_panel_and_holdout(spark, data_dir))


def panel_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight standard panel reports and return their summary metrics."""
    return reports.analyse_panel(
        spark, table_path(data_dir, "demand_panel"), new_work_dir(spark, "analysis")
    )


def _load_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.compute_product_stats(load_panel(spark, data_dir))


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard SQL reports on the panel and raw lines, and return the last one (zero-demand streaks)."""
    paths = table_path(data_dir, "demand_panel"), table_path(data_dir, "invoice_lines")
    return sql_script.run_sql(spark, *paths, new_work_dir(spark, "sql_reports"))

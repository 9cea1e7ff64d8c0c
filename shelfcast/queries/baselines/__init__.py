"""Baseline forecasts and comparisons between them."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.history import SEASON
from shelfcast.models.horizon import weekly_mean_forecast
from shelfcast.operators import baselines
from shelfcast.operators.holdout import HOLDOUT_DAYS
from shelfcast.queries.inputs import clean_lines, load_panel_and_holdout, load_panel
from shelfcast.sources.readers import read_table


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Forecast each product's daily demand as its value ``season`` days earlier (one week by default)."""
    return baselines.seasonal_naive(load_panel(spark, data_dir), season)


def seasonal_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's in-sample baseline error and identify series that cannot be scored."""
    return baselines.seasonal_scale(*load_panel_and_holdout(spark, data_dir))


def open_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the last open day of the same weekday, so closures do not distort the next week's forecast."""
    return baselines.open_day_baseline(
        load_panel(spark, data_dir), read_table(spark, data_dir, "shop_closures")
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baselines over six consecutive holdout windows."""
    return baselines.rolling_origin_backtest(*load_panel_and_holdout(spark, data_dir))


def best_baseline_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's best baseline on a validation window and evaluate it on the holdout."""
    return baselines.best_baseline_per_product(*load_panel_and_holdout(spark, data_dir))


def country_series_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the seasonal-naive forecast per product and country, starting from raw lines."""
    return baselines.country_series_baseline(clean_lines(spark, data_dir), HOLDOUT_DAYS)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast eight weeks beyond the panel, using earlier predictions as weekly lags."""
    return weekly_mean_forecast(load_panel(spark, data_dir))

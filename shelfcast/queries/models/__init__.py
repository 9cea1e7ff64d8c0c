"""Global and per-product forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import per_product, probabilistic, seasonality
from shelfcast.operators.features import build_features_for_span
from shelfcast.plans import forecasting
from shelfcast.queries.inputs import (
    resolve_expected_rows,
    load_panel_and_holdout,
    load_panel,
)
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the global model, score it against the baseline on the holdout, and write the metrics."""
    return forecasting.evaluate_model(
        spark, table_path(data_dir, "demand_panel"), new_work_dir(spark, "evaluation")
    )


def transactions_to_forecast(
    spark: SparkSession, data_dir: str, expected_rows: int | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw lines to the global model's scored holdout for the top 50 products."""
    source = table_path(data_dir, "invoice_lines")
    target = new_work_dir(spark, "forecast")
    row_count = resolve_expected_rows(spark, data_dir, expected_rows)
    return forecasting.build_and_evaluate(
        spark, source, target, expected_rows=row_count
    )


def boosted_future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global model on the full panel and recursively forecast the next 56 days."""
    return forecasting.forecast_ahead(
        spark, table_path(data_dir, "demand_panel"), new_work_dir(spark, "forecast")
    )


def quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 90th percentile of daily demand."""
    return probabilistic.quantile_forecast(*load_panel_and_holdout(spark, data_dir))


def sale_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of non-zero demand for each product and holdout day."""
    return probabilistic.sale_probability(*load_panel_and_holdout(spark, data_dir))


def croston_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product with Croston's method (smoothed demand sizes and intervals) and score the holdout."""
    return per_product.croston(*load_panel_and_holdout(spark, data_dir))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential smoothing with weekly seasonality per product and score the holdout."""
    return per_product.seasonal_smoothing(*load_panel_and_holdout(spark, data_dir))


def per_product_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression per product and score the holdout."""
    return per_product.ridge_regression(*load_panel_and_holdout(spark, data_dir))


def launch_adjusted_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a daily seasonal index adjusted for product launches and discontinuations."""
    return seasonality.launch_adjusted_index(load_panel(spark, data_dir))

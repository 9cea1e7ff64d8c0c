"""Streaming queries. Each processes all available data in a stored table and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.inputs import load_panel_and_holdout
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path
from shelfcast.streaming import customers, demand, forecasts, lines


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed into an append-only table."""
    return lines.stream_clean_lines(
        spark, _feed_path(data_dir), new_work_dir(spark, "clean_lines")
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the cleaning funnel by arrival date."""
    return lines.stream_quality(
        spark, _feed_path(data_dir), new_work_dir(spark, "quality")
    )


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain clean demand per product and day, updating past days with late-arriving lines."""
    return demand.stream_daily_demand(
        spark, _feed_path(data_dir), new_work_dir(spark, "daily_demand")
    )


def stream_late_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separately track demand that arrives more than two days after the sale."""
    return demand.stream_late_demand(
        spark, _feed_path(data_dir), new_work_dir(spark, "late_demand")
    )


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's demand over a seven-day sliding window."""
    return demand.stream_rolling_demand(
        spark, _feed_path(data_dir), new_work_dir(spark, "rolling_demand")
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the feed's top 50 products by demand."""
    return demand.stream_top_products(
        spark, _feed_path(data_dir), new_work_dir(spark, "leaderboard")
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's last purchase, order count and spend, bootstrapped from history."""
    history_path = table_path(data_dir, "invoice_lines")
    return customers.stream_customer_totals(
        spark, history_path, _feed_path(data_dir), new_work_dir(spark, "customers")
    )


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain next-day lag and rolling features for each product."""
    return forecasts.stream_lag_features(
        spark, _panel_path(data_dir), new_work_dir(spark, "features")
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily accuracy from a stream of forecasts and a stream of actuals."""
    log_path = table_path(data_dir, "forecast_log")
    return forecasts.stream_forecast_errors(
        spark, _panel_path(data_dir), log_path, new_work_dir(spark, "errors")
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the global model, then issue next-day forecasts as the holdout streams in."""
    _, holdout = load_panel_and_holdout(spark, data_dir)
    panel_path = _panel_path(data_dir)
    return forecasts.stream_model_scoring(
        spark, panel_path, panel_path, new_work_dir(spark, "scoring"), holdout.first
    )


def _feed_path(data_dir: str) -> str:
    return table_path(data_dir, "invoice_arrivals")


def _panel_path(data_dir: str) -> str:
    return table_path(data_dir, "demand_panel")

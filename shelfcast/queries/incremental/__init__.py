"""Tables maintained by an initial load followed by incremental batch updates."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import incremental, weekly
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path


def merge_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming batches into the clean table, skipping duplicates, and log each merge."""
    return incremental.merge_clean_lines(
        spark, *_line_paths(data_dir), new_work_dir(spark, "merge")
    )


def upsert_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily demand per product from batches containing new dates and late-arriving lines."""
    return incremental.upsert_daily_demand(
        spark, *_line_paths(data_dir), new_work_dir(spark, "daily_demand")
    )


def refresh_top_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored panel of the top 50 products from incoming batches and return the changes."""
    return incremental.refresh_panel(
        spark, *_line_paths(data_dir), new_work_dir(spark, "refresh")
    )


def append_feature_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each of the panel's last seven days to a stored feature table and return the new rows."""
    source = table_path(data_dir, "demand_panel")
    target = new_work_dir(spark, "features")
    return incremental.append_feature_days(spark, source, target, first_run_days=7)


def upsert_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecast per product and day from the revision log."""
    source = table_path(data_dir, "forecast_log")
    target = new_work_dir(spark, "forecasts")
    return incremental.upsert_forecasts(spark, source, target)


def weekly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next seven days for the top 50 products after each weekly batch, and join the actuals."""
    return weekly.forecast_weekly(
        spark, *_line_paths(data_dir), new_work_dir(spark, "weekly")
    )


def _line_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "invoice_lines"), table_path(
        data_dir, "invoice_arrivals"
    )

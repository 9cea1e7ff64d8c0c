"""Feature engineering and the train/holdout split."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import calendar
from shelfcast.functions.history import history_features
from shelfcast.operators import features, holdout
from shelfcast.plans import forecasting
from shelfcast.queries.inputs import load_panel_and_holdout, load_panel
from shelfcast.runtime import materialize, new_work_dir
from shelfcast.sources.readers import table_path


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekday, week and month features to the panel."""
    return load_panel(spark, data_dir).withColumns(calendar.calendar_features())


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each product's quantity lagged by 1, 7, 14 and 28 days."""
    return load_panel(spark, data_dir).withColumns(history_features(windows=()))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each product's rolling means over the previous 7 and 28 days."""
    return load_panel(spark, data_dir).withColumns(history_features(lags=()))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all calendar, lag and rolling features, using only past demand."""
    return features.feature_table(load_panel(spark, data_dir))


def split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of the 56-day holdout."""
    return holdout.split_cutoff(load_panel(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test sets as separate tables and return a summary of the split."""
    return forecasting.split_panel(
        spark, table_path(data_dir, "demand_panel"), new_work_dir(spark, "split")
    )

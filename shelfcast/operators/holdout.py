"""Time-based train/test split: hold out the last days of a panel, using one cutoff date for all products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SplitError
from shelfcast.operators.spans import EMPTY_SPAN, Span, get_date_span

# The default length of the holdout: eight weeks.
HOLDOUT_DAYS = 56


def split_cutoff(panel: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return a single row with the ``cutoff``, the first day of the holdout."""
    return panel.agg(F.date_sub(F.max("sale_date"), holdout_days - 1).alias("cutoff"))


def holdout_span(panel: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Span:
    """Return the span of the panel's last ``holdout_days`` calendar days, which starts at the cutoff."""
    return get_date_span(panel).tail(holdout_days)


def training_span(panel_span: Span, holdout: Span) -> Span:
    """Return the panel's span before the holdout. Raise a ``SplitError`` if either split is empty."""
    training = Span(panel_span.first, holdout.preceding(1).last)
    if not training.days or not holdout.overlap(panel_span).days:
        raise SplitError(
            f"The split has {training.days} training and {holdout.overlap(panel_span).days} test days."
        )
    return training


def time_split(panel: DataFrame, holdout: Span) -> tuple[DataFrame, DataFrame]:
    """Split the panel into training and holdout rows, validated by ``require_time_order``."""
    train = panel.filter(holdout.follows())
    test = panel.filter(holdout.covers())
    require_time_order(train, test)
    return train, test


def require_time_order(train: DataFrame, test: DataFrame) -> None:
    """Raise a ``SplitError`` unless both splits have rows and every training day precedes every test day."""
    train_span = get_date_span(train)
    test_span = get_date_span(test)
    if EMPTY_SPAN in (train_span, test_span):
        raise SplitError(
            f"The split has {train_span.days} training and {test_span.days} test days."
        )
    if train_span.last >= test_span.first:
        raise SplitError(
            f"Training runs to {train_span.last}, but testing starts on {test_span.first}."
        )


def describe_split(train: DataFrame, test: DataFrame, holdout: Span) -> DataFrame:
    """Return one row per split with its size, date range and total quantity."""
    combined = train.withColumn("side", F.lit("train")).unionByName(
        test.withColumn("side", F.lit("test"))
    )
    return combined.groupBy("side").agg(
        F.lit(holdout.first).alias("cutoff"),
        F.count("*").alias("panel_rows"),
        F.count_distinct("stock_code").alias("products"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.sum("quantity").alias("total_qty"),
    )

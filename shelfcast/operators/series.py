"""Per-product time series diagnostics for choosing a forecasting method and assessing forecastability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.history import LAGS, history_features
from shelfcast.functions.numeric import round_for_comparison, correlation
from shelfcast.operators.spans import Span

# Cut-offs from Syntetos, Boylan and Croston (2005) for the average demand interval (ADI) and the squared
# coefficient of variation (CV^2) of demand sizes.
INTERVAL_CUTOFF = 1.32
SIZE_CUTOFF = 0.49
# Exactly 52 weeks, so year-over-year comparisons align on the same weekday.
DAYS_TO_LAST_YEAR = 364


def classify_demand_patterns(panel: DataFrame) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy."""
    demand_size = F.when(F.col("quantity") > 0, F.col("quantity"))
    demand_stats = panel.groupBy("stock_code").agg(
        F.count(demand_size).alias("selling_days"),
        F.try_divide(F.count("*"), F.count(demand_size)).alias("mean_interval"),
        F.try_divide(
            F.var_samp(demand_size), F.avg(demand_size) * F.avg(demand_size)
        ).alias("size_cv2"),
    )
    is_frequent = F.col("mean_interval") < INTERVAL_CUTOFF
    has_low_variability = round_for_comparison("size_cv2") < SIZE_CUTOFF
    pattern = (
        F.when(F.col("selling_days") < 2, "too_few")
        .when(is_frequent & has_low_variability, "smooth")
        .when(is_frequent, "erratic")
        .when(has_low_variability, "intermittent")
        .otherwise("lumpy")
    )
    return demand_stats.withColumn("demand_pattern", pattern)


def product_autocorrelation(panel: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Compute demand autocorrelation in a single shuffle, returning one row per product and lag."""

    def build_lag_stats(lag: int) -> Column:
        lagged_qty = F.col(f"lag_{lag}")
        return F.struct(
            F.lit(lag).alias("lag_days"),
            F.count(lagged_qty).alias("pairs"),
            correlation(F.col("quantity"), lagged_qty).alias("autocorr"),
        )

    return (
        panel.withColumns(history_features(lags, windows=()))
        .groupBy("stock_code")
        .agg(F.array(*map(build_lag_stats, lags)).alias("by_lag"))
        .select("stock_code", F.inline("by_lag"))
    )


def holdout_drift(panel: DataFrame, holdout: Span) -> DataFrame:
    """Measure each product's holdout drift relative to the training period and the same period a year earlier.

    ``ks_distance`` is the two-sample Kolmogorov-Smirnov statistic, computed from the counts per distinct quantity.
    """
    period_filters = {
        "train": holdout.follows(),
        "holdout": holdout.covers(),
        "last_year": holdout.moved_back(DAYS_TO_LAST_YEAR).covers(),
    }
    quantity_counts = panel.groupBy("stock_code", "quantity").agg(
        *(
            F.count_if(condition).alias(period)
            for period, condition in period_filters.items()
        )
    )
    window = Window.partitionBy("stock_code")

    def compute_ecdf(period: str) -> Column:
        return F.try_divide(
            F.sum(period).over(window.orderBy("quantity")), F.sum(period).over(window)
        )

    def compute_mean(period: str) -> Column:
        return F.try_divide(F.sum(F.col("quantity") * F.col(period)), F.sum(period))

    return (
        quantity_counts.withColumn(
            "gap", F.abs(compute_ecdf("train") - compute_ecdf("holdout"))
        )
        .groupBy("stock_code")
        .agg(
            *(
                compute_mean(period).alias(f"{period}_mean")
                for period in period_filters
            ),
            F.try_divide(compute_mean("holdout"), compute_mean("train")).alias(
                "ramp_ratio"
            ),
            F.try_divide(compute_mean("holdout"), compute_mean("last_year")).alias(
                "yoy_ratio"
            ),
            F.max("gap").alias("ks_distance"),
        )
    )

"""Per-product demand history features, computed from panel rows or from an array of recent quantities.

Lags are row offsets, so they equal days only on a panel without gaps. A panel has at most one row per product
and day, so window partition size is bounded by the date range regardless of sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Seasonal period, lag offsets and rolling-mean window sizes, in days.
SEASON = 7
LAGS = (1, 7, 14, 28)
MEAN_WINDOWS = (7, 28)

LOOKBACK_DAYS = max(*LAGS, *MEAN_WINDOWS)
HISTORY_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(f"roll_mean_{window_size}" for window_size in MEAN_WINDOWS),
)


def product_window() -> WindowSpec:
    """Return a per-product window ordered by date. All expressions over it share a single shuffle and sort."""
    return Window.partitionBy("stock_code").orderBy("sale_date")


def lag_quantity(lag: int) -> Column:
    """Return the quantity ``lag`` rows earlier, or null if there is no such row."""
    return F.lag("quantity", lag).over(product_window())


def rolling_mean(window_size: int) -> Column:
    """Return the mean quantity of the ``window_size`` rows before the current row; null until the window is full."""
    window = product_window().rowsBetween(-window_size, -1)
    return F.when(
        lag_quantity(window_size).isNotNull(),
        F.sum("quantity").over(window) / window_size,
    )


def history_features(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = MEAN_WINDOWS
) -> dict[str, Column]:
    """Return the lag and rolling-mean features for each panel row."""
    return {
        **{f"lag_{lag}": lag_quantity(lag) for lag in lags},
        **{
            f"roll_mean_{window_size}": rolling_mean(window_size)
            for window_size in windows
        },
    }


def next_day_features(history: Column) -> dict[str, Column]:
    """Return the next day's lags and rolling means from ``history``, an array of quantities ordered newest first."""
    return {
        **{f"lag_{lag}": F.get(history, lag - 1) for lag in LAGS},
        **{
            f"roll_mean_{size}": F.when(
                F.size(history) >= size, array_mean(F.slice(history, 1, size))
            )
            for size in MEAN_WINDOWS
        },
    }


def quantities_by_date(condition: Column) -> Column:
    """Aggregate: array of a product's quantities on the days matching the condition, oldest first."""
    return F.sort_array(
        F.collect_list(F.when(condition, F.struct("sale_date", "quantity")))
    )["quantity"]


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value),
        F.size(values),
    )

"""Demand patterns over time, computed from demand lines or their ``daily_demand`` aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import is_saturday, sale_date_column, week_start
from shelfcast.functions.numeric import correlation
from shelfcast.operators.cleaning import drop_undated_lines
from shelfcast.operators.panel import TOP_PRODUCTS, rank_products
from shelfcast.operators.spans import get_date_span, fill_missing_days, flag_closures
from shelfcast.runtime import materialize


def weekly_demand(demand: DataFrame) -> DataFrame:
    """Compute each product's quantity and number of selling days per Monday-to-Sunday week."""
    # A weekday bitmask counts distinct days without the second shuffle that a distinct count needs.
    weekday_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.weekday(sale_date_column()))
    )
    return (
        drop_undated_lines(demand)
        .groupBy("stock_code", week_start(sale_date_column()).alias("week_start"))
        .agg(
            F.sum("quantity").alias("quantity"),
            F.bit_count(weekday_mask).alias("active_days"),
        )
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    """Sum ``quantity`` by ``sale_date`` across all products, filling gaps to give one row per calendar day."""
    per_day = sales.filter(F.col("sale_date").isNotNull()).groupBy("sale_date")
    return fill_missing_days(per_day.agg(F.sum("quantity").alias("quantity")))


def weekday_profile(totals: DataFrame) -> DataFrame:
    """Average ``daily_totals`` by weekday. ``weekday_cv`` is the coefficient of variation of those means."""
    global_window = Window.partitionBy()  # A single partition is safe: at most 7 rows.
    return (
        totals.groupBy(F.weekday("sale_date").alias("dayofweek"))
        .agg(F.count("*").alias("day_count"), F.avg("quantity").alias("mean_qty"))
        .withColumns(
            {
                "total_days": F.sum("day_count").over(global_window),
                "weekday_cv": F.try_divide(
                    F.stddev_samp("mean_qty").over(global_window),
                    F.avg("mean_qty").over(global_window),
                ),
            }
        )
    )


def weekday_strength(profile: DataFrame) -> DataFrame:
    """Return the ``weekday_cv`` of a ``weekday_profile`` as a single row."""
    return profile.agg(F.max("weekday_cv").alias("weekday_cv"))


def total_autocorrelation(totals: DataFrame, lags: Sequence[int] = (1, 7)) -> DataFrame:
    """Return a single row with the autocorrelation of ``daily_totals`` at each lag."""
    lagged = totals.select("*", F.explode(F.lit(list(lags))).alias("lag")).select(
        "lag",
        F.date_add("sale_date", "lag").alias("sale_date"),
        F.col("quantity").alias("earlier"),
    )

    def compute_autocorr(lag: int) -> Column:
        return correlation(
            F.col("quantity"), F.when(F.col("lag") == lag, F.col("earlier"))
        )

    return totals.join(lagged, "sale_date").agg(
        *(compute_autocorr(lag).alias(f"autocorr_lag{lag}") for lag in lags)
    )


def intermittency(daily: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Compute the share of zero-demand days and weeks for the best-selling products over the full date range.

    Periods with a sale are counted and subtracted from the total, which avoids building a zero-filled panel.
    """
    activity = materialize(
        daily.groupBy("stock_code").agg(
            F.sum("quantity").alias("total_qty"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
            F.count("sale_date").alias("daily"),
            F.count_distinct(week_start("sale_date")).alias("weekly"),
        )
    )
    span = get_date_span(activity, "first_day", "last_day")

    def summarize_grain(grain: str, num_periods: int) -> Column:
        zero_share = F.try_divide(num_periods - F.col(grain), F.lit(num_periods))
        return F.struct(
            F.lit(grain).alias("grain"),
            F.lit(num_periods).cast("bigint").alias("periods"),
            F.avg(zero_share).alias("mean_zero_share"),
            F.median(zero_share).alias("median_zero_share"),
        )

    summaries = F.array(
        summarize_grain("daily", span.days), summarize_grain("weekly", span.weeks)
    )
    return (
        rank_products(activity, top_n)
        .agg(summaries.alias("grains"))
        .select(F.inline("grains"))
    )


def trading_day_audit(demand: DataFrame, closures: DataFrame) -> DataFrame:
    """Check each day's activity against the trading calendar. A ``silent`` day suggests missing data."""
    activity = (
        drop_undated_lines(demand)
        .groupBy(sale_date_column().alias("sale_date"))
        .agg(
            F.count("*").alias("demand_lines"),
            F.count_distinct("stock_code").alias("products"),
        )
    )
    has_sales = F.col("demand_lines") > 0
    is_closed = is_saturday() | F.col("is_listed")
    status = (
        F.when(is_closed & has_sales, "traded_while_closed")
        .when(is_closed, "closed")
        .when(has_sales, "open")
        .otherwise("silent")
    )
    return flag_closures(fill_missing_days(activity), closures).select(
        *activity.columns, status.alias("status")
    )
